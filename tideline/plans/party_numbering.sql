-- Parties of each policy's current version numbered in a stable order (NULLs first).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
p AS (SELECT DISTINCT p.* FROM parties p JOIN cur c ON c.policy_number = p.policy_number AND c.run_date = p.run_date)
SELECT policy_number,
       CAST(row_number() OVER (PARTITION BY policy_number ORDER BY name_type NULLS FIRST, name_seq NULLS FIRST,
            name NULLS FIRST, street NULLS FIRST, city NULLS FIRST, zip1 NULLS FIRST, licence NULLS FIRST) AS INTEGER) AS party_no,
       name_type, name_seq, name
FROM p
