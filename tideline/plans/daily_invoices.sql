-- The day's invoices: new home business (line 24) of a book transfer (the policy's versions name more
-- than one agency) whose term starts more than 40 days after the process date is billed 40 days before
-- the term start; every other invoice on its process date.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS r
                   FROM policy_versions WHERE is_current) WHERE r = 1
), moved AS (
    SELECT policy_number FROM policy_versions GROUP BY policy_number HAVING count(DISTINCT agency_number) > 1
), new_terms AS (
    SELECT DISTINCT policy_number, term_start FROM acc WHERE trans_type = 'NEW'
), j AS (
    SELECT i.*, coalesce(c.line = '24', false) AND m.policy_number IS NOT NULL AND n.policy_number IS NOT NULL
               AND coalesce(i.term_start > i.process_date + INTERVAL 40 DAY, false) AS adv
    FROM acc i
    LEFT JOIN cur c ON c.policy_number = i.policy_number
    LEFT JOIN moved m ON m.policy_number = i.policy_number
    LEFT JOIN new_terms n ON n.policy_number = i.policy_number AND n.term_start = i.term_start
    WHERE i.bill_form = 'A10'
)
SELECT source_seq, policy_number, process_date, term_start, amount_due, due_date,
       CASE WHEN adv THEN CAST(term_start - INTERVAL 40 DAY AS DATE) ELSE process_date END AS bill_date,
       adv AS advance_billed
FROM j
WHERE CASE WHEN adv THEN CAST(term_start - INTERVAL 40 DAY AS DATE) ELSE process_date END
      = (SELECT max(process_date) FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok))
