-- Per night with a successful batch: transactions released for the first time, ledger rows (policy and process date)
-- inserted and updated, the ledger's totals afterwards and the known policies among the changed rows.
WITH ok AS (
    SELECT DISTINCT batch_no, batch_date FROM batch_headers WHERE success_failure = 'S'
), staged AS (
    SELECT b.* REPLACE (rtrim(policy_number) AS policy_number), batch_date FROM billing_txn b JOIN ok USING (batch_no)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_date, batch_no) = 1
), sums AS (
    SELECT batch_date, policy_number, process_date, sum(written_prem) AS premium, sum(cash_amt) AS cash
    FROM staged WHERE trans_type IS DISTINCT FROM 'RELEASE' AND term_start IS NOT NULL GROUP BY ALL
), days AS (
    SELECT *, batch_date = min(batch_date) OVER (PARTITION BY policy_number, process_date) AS is_new FROM sums
), nights AS (
    SELECT batch_date, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated,
           sum(premium) AS premium, sum(cash) AS cash,
           count(DISTINCT policy_number) FILTER (policy_number IN (SELECT policy_number FROM policy_versions)) AS policies
    FROM days GROUP BY batch_date
)
SELECT batch_date, (SELECT count(*) FROM staged s WHERE s.batch_date = n.batch_date) AS staged,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(sum(inserted) OVER so_far, 0) AS ledger_rows,
       CAST(coalesce(sum(premium) OVER so_far, 0) AS DECIMAL(28,2)) AS written_prem,
       CAST(coalesce(sum(nights.cash) OVER so_far, 0) AS DECIMAL(28,2)) AS cash, coalesce(policies, 0) AS policies_updated
FROM (SELECT DISTINCT batch_date FROM ok) n LEFT JOIN nights USING (batch_date)
WINDOW so_far AS (ORDER BY batch_date)
