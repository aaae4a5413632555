-- Policies in force and their premium at every month end, per state and line: each policy by its newest row then.
WITH months AS (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(run_date)), date_trunc('month', max(run_date)),
                                                INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM policy_versions
), newest AS (
    SELECT month_end, v.* FROM months JOIN policy_versions v ON v.run_date <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, policy_number ORDER BY run_date DESC, version_id DESC) = 1
)
SELECT month_end, state, line, count(*) AS policies, CAST(sum(total_prem) AS DECIMAL(28,2)) AS total_prem
FROM newest WHERE status = 'A' AND effective <= month_end AND (expiration IS NULL OR expiration > month_end)
GROUP BY month_end, state, line
