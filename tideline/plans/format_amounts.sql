-- Newest invoice amounts as grouped text and as nine digits of implied cents.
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
), lb AS (
    SELECT source_seq, amount_due FROM inv WHERE process_date = newest
)
SELECT source_seq, amount_due,
       CASE WHEN amount_due IS NULL THEN NULL
            ELSE (CASE WHEN amount_due < 0 THEN '-' ELSE '' END)
                 || format('{:,.2f}', abs(amount_due)::DOUBLE) END AS amount_text,
       CASE WHEN amount_due IS NULL THEN NULL
            WHEN length(CAST(CAST(abs(amount_due) * 100 AS BIGINT) AS VARCHAR)) > 9 THEN NULL
            ELSE lpad(CAST(CAST(abs(amount_due) * 100 AS BIGINT) AS VARCHAR), 9, '0') END AS amount_digits
FROM lb
