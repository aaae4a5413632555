-- The published commission snapshot: commission and row count per policy, process date and term start.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), cur AS (
    SELECT policy_number, agency_number FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_number
                                     ORDER BY run_date DESC, version_id DESC) AS rn
        FROM policy_versions WHERE is_current) WHERE rn = 1
)
SELECT a.policy_number, a.process_date, a.term_start, c.agency_number,
       sum(a.commission_amt) AS commission, count(*) AS txns
FROM acc a LEFT JOIN cur c ON a.policy_number = c.policy_number
GROUP BY a.policy_number, a.process_date, a.term_start, c.agency_number
