-- Active current policies and written premium per agency and line.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1)
SELECT agency_number, line, count(DISTINCT policy_number) AS policies,
       sum(total_prem) AS total_premium, max(total_prem) AS max_premium
FROM cur WHERE status = 'A'
GROUP BY agency_number, line
