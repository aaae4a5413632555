-- Has-companion flag: the multi-policy (M) account holds an active policy of line 01, 06, 22 or 24.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
q AS (SELECT DISTINCT account_number FROM cur
      WHERE status = 'A' AND line IN ('01', '06', '22', '24') AND starts_with(account_number, 'M'))
SELECT c.policy_number, c.account_number,
       CASE WHEN starts_with(c.account_number, 'M') AND c.account_number IN (SELECT account_number FROM q)
            THEN 'Y' ELSE 'N' END AS has_companion
FROM cur c
