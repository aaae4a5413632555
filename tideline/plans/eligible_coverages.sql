-- Catalog coverages each active policy may carry, plus coverages it holds except PRFD.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1), act AS (SELECT * FROM cur WHERE status = 'A')
SELECT DISTINCT a.policy_number, k.code, 'catalog' AS source
FROM act a JOIN coverage_catalog k
  ON k.line = a.line AND k.company = a.company AND (k.state = a.state OR k.state = 'XX')
 AND k.effective <= a.effective AND (k.expiration IS NULL OR a.effective <= k.expiration)
UNION
SELECT DISTINCT a.policy_number, c.cov_code, 'held'
FROM act a JOIN coverages c ON c.policy_number = a.policy_number AND c.run_date = a.run_date
WHERE c.cov_code <> 'PRFD'
