-- First party per role (insured, alternate payor, mortgagee) of each policy's current version; the mortgagee
-- only when the policy bills the mortgagee.  An insured's extra line without a digit, or any extra line
-- if it or the name holds the lender clause ISAOA, joins the name and leaves the street as the first address line;
-- otherwise the extra line is the first address line and the street the second.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) AS r
                   FROM policy_versions WHERE is_current) WHERE r = 1
), p AS (
    SELECT pa.* FROM parties pa JOIN cur c ON pa.policy_number = c.policy_number AND pa.run_date = c.run_date
    WHERE pa.name_type IN ('NI', 'AP', 'MT')
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_number, name_type
                                     ORDER BY name_seq, name, street IS NULL, name_addr NULLS FIRST,
                                              street NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                                              zip1 NULLS FIRST, zip2 NULLS FIRST) AS r
        FROM p) WHERE r = 1
), j AS (
    SELECT f.*, coalesce((f.name_type = 'NI' AND NOT regexp_matches(f.name_addr, '[0-9]'))
                         OR contains(f.name_addr, 'ISAOA'), false) OR coalesce(contains(f.name, 'ISAOA'), false) AS joins_name
    FROM first f JOIN cur c ON f.policy_number = c.policy_number
    WHERE f.name_type <> 'MT' OR c.bill_to = 'M'
)
SELECT policy_number, name_type AS role, name_seq,
       CASE WHEN joins_name THEN concat_ws(' ', trim(name), trim(name_addr)) ELSE trim(name) END AS name,
       CASE WHEN joins_name OR name_addr IS NULL THEN street ELSE name_addr END AS address1,
       CASE WHEN joins_name OR name_addr IS NULL THEN NULL ELSE street END AS address2,
       city, state, zip1, zip2
FROM j
