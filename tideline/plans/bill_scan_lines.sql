-- Payment scan line of each policy's newest invoice: the policy number and the check digit of its last ten
-- characters, the amount due and the gross (policy premium) each as nine digits of cents followed by their
-- check digit, then company and final due date (yyyyMMdd) with one check digit over both.  Check digits
-- weigh digits 1, 2, 1, 2, ... from the left and take (10 - sum mod 10) mod 10.  A field that does not fit
-- leaves the line NULL.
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
    SELECT b.policy_number, b.due_date, b.amount_due, c.company, c.total_prem, c.expiration,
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
), fd AS (
    SELECT policy_number, due_date, company, total_prem, amount_due,
           CASE WHEN due_date IS NULL OR expiration IS NULL OR days IS NULL THEN NULL
                ELSE least(CAST(due_date + to_days(CAST(days + extra AS INTEGER)) AS DATE), expiration) END
               AS final_due
    FROM g
), parts AS (
    SELECT *, CASE WHEN length(policy_number) >= 10 THEN substr(policy_number, -10) END AS pol10,
           CASE WHEN length(CAST(CAST(abs(amount_due) * 100 AS DECIMAL(38, 0)) AS VARCHAR)) <= 9
                THEN lpad(CAST(CAST(abs(amount_due) * 100 AS DECIMAL(38, 0)) AS VARCHAR), 9, '0') END AS amt,
           CASE WHEN length(CAST(CAST(abs(total_prem) * 100 AS DECIMAL(38, 0)) AS VARCHAR)) <= 9
                THEN lpad(CAST(CAST(abs(total_prem) * 100 AS DECIMAL(38, 0)) AS VARCHAR), 9, '0') END AS grs,
           company || strftime(final_due, '%Y%m%d') AS tail
    FROM fd
), digits AS (
    SELECT *,
           CASE WHEN regexp_full_match(pol10, '[0-9]{10}') THEN (10 - list_sum(list_transform(range(1, 11),
                lambda i: CAST(substr(pol10, i, 1) AS INTEGER) * (2 - i % 2))) % 10) % 10 END AS pol_cd,
           CASE WHEN regexp_full_match(amt, '[0-9]{9}') THEN (10 - list_sum(list_transform(range(1, 10),
                lambda i: CAST(substr(amt, i, 1) AS INTEGER) * (2 - i % 2))) % 10) % 10 END AS amt_cd,
           CASE WHEN regexp_full_match(grs, '[0-9]{9}') THEN (10 - list_sum(list_transform(range(1, 10),
                lambda i: CAST(substr(grs, i, 1) AS INTEGER) * (2 - i % 2))) % 10) % 10 END AS grs_cd,
           CASE WHEN regexp_full_match(tail, '[0-9]{10}') THEN (10 - list_sum(list_transform(range(1, 11),
                lambda i: CAST(substr(tail, i, 1) AS INTEGER) * (2 - i % 2))) % 10) % 10 END AS tail_cd
    FROM parts
)
SELECT policy_number, amount_due, total_prem AS gross, company, final_due,
       CASE WHEN pol10 IS NOT NULL AND amt IS NOT NULL AND grs IS NOT NULL AND final_due IS NOT NULL
                 AND length(tail) = 10 AND pol_cd IS NOT NULL
            THEN concat_ws(' ', policy_number, CAST(pol_cd AS VARCHAR), amt || CAST(amt_cd AS VARCHAR),
                           grs || CAST(grs_cd AS VARCHAR), company, strftime(final_due, '%Y%m%d'),
                           CAST(tail_cd AS VARCHAR)) END AS scan_line
FROM digits
