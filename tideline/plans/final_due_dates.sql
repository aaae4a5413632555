-- Last acceptable payment date of each policy's newest invoice (no agency exceptions).
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), bill AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_number
                                     ORDER BY process_date DESC, source_seq DESC) AS r2
        FROM acc WHERE bill_form = 'A10') WHERE r2 = 1
), cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_number
                                     ORDER BY run_date DESC, version_id DESC) AS rn
        FROM policy_versions WHERE is_current) WHERE rn = 1
), d AS (
    SELECT b.policy_number, b.due_date, c.expiration,
           (month(b.due_date) = 12 AND day(b.due_date) >= 15)
               OR (month(b.due_date) = 1 AND day(b.due_date) <= 5) AS win,
           c.num_reminders > 0 AS rem,
           c.pay_option = 'T' AS ten,
           c.state, c.line, c.points, c.num_lapsed
    FROM bill b JOIN cur c ON b.policy_number = c.policy_number
), g AS (
    SELECT *, CASE
        WHEN state <> 'RI' THEN CASE WHEN win THEN (CASE WHEN rem THEN 25 ELSE 35 END)
                                     ELSE (CASE WHEN rem THEN 23 ELSE 33 END) END
        WHEN line IN ('01', '05') AND ten THEN CASE WHEN win THEN (CASE WHEN rem THEN 15 ELSE 25 END)
                                                    ELSE (CASE WHEN rem THEN 13 ELSE 23 END) END
        WHEN line IN ('01', '03', '05') AND NOT ten AND NOT win THEN (CASE WHEN rem THEN 15 ELSE 25 END)
        END AS days,
        CASE WHEN points NOT IN ('00', '98', '99') OR num_lapsed > 0 THEN 0 ELSE 5 END AS extra
    FROM d
)
SELECT policy_number, due_date,
       CASE WHEN due_date IS NULL OR expiration IS NULL OR days IS NULL THEN NULL
            ELSE least(CAST(due_date + to_days(CAST(days + extra AS INTEGER)) AS DATE), expiration) END AS final_due
FROM g
