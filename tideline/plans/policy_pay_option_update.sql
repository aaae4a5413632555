-- Current policies' pay option after a plain correlated update (mode null) from the latest accepted billing row.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), src AS (
    SELECT policy_number, pay_option FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_number
                                     ORDER BY process_date DESC, source_seq DESC) AS r2
        FROM acc) WHERE r2 = 1
), cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_number
                                     ORDER BY run_date DESC, version_id DESC) AS rn
        FROM policy_versions WHERE is_current) WHERE rn = 1
)
SELECT c.policy_number, c.pay_option AS old_pay_option, s.pay_option AS pay_option
FROM cur c LEFT JOIN src s ON c.policy_number = s.policy_number
