-- New account numbers ('B' and nine digits from 1) for current policies without an account.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1)
SELECT policy_number, 'B' || lpad(CAST(row_number() OVER (ORDER BY policy_number) AS VARCHAR), 9, '0') AS account_number
FROM cur WHERE account_number IS NULL
