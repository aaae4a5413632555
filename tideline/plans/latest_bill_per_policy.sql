-- Each policy's invoices (form A10) on its newest invoice process date; ties all survive.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), inv AS (
    SELECT *, max(process_date) OVER (PARTITION BY policy_number) AS newest
    FROM acc WHERE bill_form = 'A10'
)
SELECT source_seq, policy_number, process_date, amount_due, due_date
FROM inv WHERE process_date = newest
