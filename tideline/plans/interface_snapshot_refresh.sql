-- Rows of the five billing-interface snapshots of a first refresh.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), accepted AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) = 1
), accounts AS (
    SELECT DISTINCT policy_number, process_date, term_start FROM accepted
), current AS (
    SELECT policy_number, run_date, bill_to FROM policy_versions WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) = 1
), roles AS (
    SELECT DISTINCT policy_number, name_type FROM parties JOIN current USING (policy_number, run_date)
    WHERE name_type IN ('NI', 'AP') OR (name_type = 'MT' AND bill_to = 'M')
), premium AS (
    SELECT * FROM accepted WHERE trans_type IN ('NEW', 'RENEWAL', 'ENDORSEMENT', 'CANCELLATION')
), receivables AS (
    SELECT policy_number, process_date, term_start, 'PREM' AS code, commission_amt, written_prem FROM premium
    UNION
    SELECT rtrim(policy_number), process_date, term_start, receivable_code, 0, receivable_amt FROM tax_receivables
)
SELECT 'accounts' AS snapshot, 1 AS version, (SELECT count(*) FROM accounts) AS row_count
UNION ALL SELECT 'parties', 1, (SELECT count(*) FROM accounts JOIN roles USING (policy_number))
UNION ALL SELECT 'premium_transactions', 1, (SELECT count(*) FROM premium)
UNION ALL SELECT 'commission', 1, (SELECT count(*) FROM accounts)
UNION ALL SELECT 'receivables', 1, (SELECT count(*) FROM receivables)
