-- What each policy owes on the newest process date, by age, after its credits settled the oldest debts first.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), accepted AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) = 1
), as_of AS (SELECT max(process_date) AS d FROM billing_txn), amounts AS (
    SELECT policy_number, process_date, written_prem AS amount FROM accepted
    UNION ALL SELECT policy_number, process_date, -cash_amt FROM accepted
    UNION ALL SELECT policy_number, process_date, receivable_amt
    FROM (SELECT DISTINCT * REPLACE (rtrim(policy_number) AS policy_number) FROM tax_receivables)
), queue AS (
    SELECT policy_number, process_date, amount, (SELECT d FROM as_of) - process_date AS age,
           sum(greatest(amount, 0)) OVER (PARTITION BY policy_number ORDER BY process_date, amount
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           + sum(least(amount, 0)) OVER (PARTITION BY policy_number) AS unsettled
    FROM amounts WHERE process_date <= (SELECT d FROM as_of)
), debts AS (
    SELECT *, greatest(0, least(greatest(amount, 0), unsettled)) AS still_open FROM queue
)
SELECT policy_number, sum(amount) AS balance,
       sum(CASE WHEN age <= 30 THEN still_open ELSE 0 END) AS due_0_30,
       sum(CASE WHEN age BETWEEN 31 AND 60 THEN still_open ELSE 0 END) AS due_31_60,
       sum(CASE WHEN age BETWEEN 61 AND 90 THEN still_open ELSE 0 END) AS due_61_90,
       sum(CASE WHEN age > 90 THEN still_open ELSE 0 END) AS due_over_90,
       min(CASE WHEN still_open > 0 THEN process_date END) AS oldest_due
FROM debts GROUP BY policy_number HAVING sum(amount) <> 0
