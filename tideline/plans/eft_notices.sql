-- Bank-withdrawal notices in one table.  CHANGE: a policy's day-end pay option (that of the day's highest
-- source_seq with a pay option) moves to or from withdrawal (E) against its previous billed day.  CONFIRM:
-- a day's withdrawal payments per policy, amount and count each filling two columns.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), days AS (
    SELECT policy_number, process_date, arg_max(pay_option, source_seq) AS pay_option
    FROM acc WHERE pay_option IS NOT NULL GROUP BY policy_number, process_date
), lagged AS (
    SELECT *, lag(pay_option) OVER (PARTITION BY policy_number ORDER BY process_date) AS previous_pay_option
    FROM days
)
SELECT 'CHANGE' AS notice_type, policy_number, process_date, pay_option, previous_pay_option,
       NULL::DECIMAL(28, 2) AS withdrawal_amount, NULL::DECIMAL(28, 2) AS confirmed_amount,
       NULL::BIGINT AS withdrawal_count, NULL::BIGINT AS confirmed_count
FROM lagged
WHERE pay_option <> previous_pay_option AND (pay_option = 'E' OR previous_pay_option = 'E')
UNION ALL
SELECT 'CONFIRM', policy_number, process_date, 'E', NULL, sum(cash_amt), sum(cash_amt), count(*), count(*)
FROM acc WHERE trans_type = 'PAYMENT' AND pay_option = 'E'
GROUP BY policy_number, process_date
