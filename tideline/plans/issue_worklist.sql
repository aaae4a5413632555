-- Loader-created NJ home policies (prefix HO) in status I or R, effective after 2023-06-30.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1)
SELECT policy_number, agency_number, status, effective
FROM cur
WHERE created_by = 'LOADER' AND starts_with(policy_number, 'HO') AND line = '24' AND state = 'NJ'
  AND status IN ('I', 'R') AND effective > DATE '2023-06-30'
