-- Receivable detail: the premium of each premium transaction with its commission under code PREM, and the tax
-- receivables at zero commission; distinct rows.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), accepted AS (
    SELECT * FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) = 1
)
SELECT rtrim(policy_number) AS policy_number, process_date, term_start, 'PREM' AS code, commission_amt AS commission,
       written_prem AS amount
FROM accepted WHERE trans_type IN ('NEW', 'RENEWAL', 'ENDORSEMENT', 'CANCELLATION')
UNION
SELECT rtrim(policy_number), process_date, term_start, receivable_code, 0, receivable_amt FROM tax_receivables
