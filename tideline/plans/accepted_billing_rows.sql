-- Accepted billing rows: one row per source_seq from its lowest successful batch.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b
    WHERE b.batch_no IN (SELECT batch_no FROM ok)
)
SELECT source_seq, batch_no, rtrim(policy_number) AS policy_number, process_date, term_start,
       addl_key, trans_type, policy_status, pay_option, act_code, bill_form, written_prem,
       amount_due, cash_amt, prev_amt_due, due_date, commission_amt, loaded_at
FROM ranked
WHERE rn = 1
