-- Leap year, month end and accounting month of each current policy term.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1)
SELECT policy_number, effective,
       (year(effective) % 4 = 0 AND year(effective) % 100 <> 0) OR year(effective) % 400 = 0 AS leap_year,
       last_day(effective) AS month_end,
       date_trunc('month', CASE WHEN change_date IS NULL OR run_date >= change_date THEN run_date
                                ELSE change_date END)::DATE AS accounting_month
FROM cur
