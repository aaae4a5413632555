-- Premium written, earned and unearned per line and month, in whole cents.
WITH ok AS (
    SELECT DISTINCT batch_no, batch_date FROM batch_headers WHERE success_failure = 'S'
), staged AS (
    SELECT b.*, batch_date FROM billing_txn b JOIN ok USING (batch_no)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_date, batch_no) = 1
), owner AS (
    SELECT policy_number, line FROM policy_versions
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY run_date, version_id) = 1
), booked AS (
    SELECT line, CAST(date_trunc('month', greatest(process_date, batch_date)) AS DATE) AS booked,
           CAST(written_prem * 100 AS HUGEINT) AS cents, CAST(term_start + INTERVAL 364 DAY AS DATE) AS last_day,
           CASE WHEN term_start IS NOT NULL THEN date_diff('day', greatest(process_date, term_start), last_day) + 1 END AS days
    FROM staged s LEFT JOIN owner o ON o.policy_number = rtrim(s.policy_number)
), months AS (
    SELECT line, CAST(unnest(range(first, (SELECT max(booked) FROM booked) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM (SELECT line, min(booked) AS first FROM booked GROUP BY line)
), parts AS (
    SELECT m.line, month, CASE WHEN booked = month THEN cents ELSE 0 END AS written, cents,
           CASE WHEN days > 0 THEN least(days, greatest(0, date_diff('day', last_day(month), b.last_day))) ELSE 0 END AS days_left,
           CASE WHEN days > 0 THEN days ELSE 1 END AS days
    FROM months m JOIN booked b ON b.line IS NOT DISTINCT FROM m.line AND booked <= month
), sums AS (
    SELECT line, month, sum(written) AS written, sum(sign(cents) * ((2 * abs(cents) * days_left + days) // (2 * days))) AS unearned
    FROM parts GROUP BY line, month
)
SELECT month, line, CAST(written * 0.01 AS DECIMAL(28,2)) AS written_prem,
       CAST((coalesce(lag(unearned) OVER (PARTITION BY line ORDER BY month), 0) + written - unearned) * 0.01 AS DECIMAL(28,2)) AS earned_prem,
       CAST(unearned * 0.01 AS DECIMAL(28,2)) AS unearned_prem
FROM (SELECT line, month, CAST(written AS DECIMAL(28,0)) AS written, CAST(unearned AS DECIMAL(28,0)) AS unearned FROM sums)
