-- Bill addressee per policy: mortgagee (bill-to M) or payor (P) else insured, each field falling back to the insured.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS rn_cur FROM policy_versions WHERE is_current) WHERE rn_cur = 1),
f AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY policy_number, run_date, name_type
          ORDER BY name_seq, name, street IS NULL, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                   zip1 NULLS FIRST) AS rn
      FROM parties p WHERE name_type IN ('NI', 'MT', 'AP')) WHERE rn = 1),
j AS (SELECT c.policy_number, c.run_date,
             CASE c.bill_to WHEN 'M' THEN 'MT' WHEN 'P' THEN 'AP' ELSE 'NI' END AS want FROM cur c)
SELECT j.policy_number, CASE WHEN ch.policy_number IS NULL THEN 'NI' ELSE ch.name_type END AS role,
       coalesce(ch.name, ni.name) AS name, coalesce(ch.street, ni.street) AS street,
       coalesce(ch.city, ni.city) AS city, coalesce(ch.state, ni.state) AS state, coalesce(ch.zip1, ni.zip1) AS zip1
FROM j
LEFT JOIN f ch ON ch.policy_number = j.policy_number AND ch.run_date = j.run_date AND ch.name_type = j.want
LEFT JOIN f ni ON ni.policy_number = j.policy_number AND ni.run_date = j.run_date AND ni.name_type = 'NI'
