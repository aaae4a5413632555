-- Row and distinct-policy counts of the billing stages: source, staged, detail and ledger.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), det AS (
    SELECT * FROM acc WHERE trans_type <> 'RELEASE' AND term_start IS NOT NULL
)
SELECT 'source' AS stage, count(*) AS row_count, count(DISTINCT rtrim(policy_number)) AS policy_count FROM billing_txn
UNION ALL SELECT 'staged', count(*), count(DISTINCT policy_number) FROM acc
UNION ALL SELECT 'detail', count(*), count(DISTINCT policy_number) FROM det
UNION ALL SELECT 'ledger', (SELECT count(*) FROM (SELECT DISTINCT policy_number, process_date FROM det)),
                 count(DISTINCT policy_number) FROM det
