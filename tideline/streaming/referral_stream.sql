-- Every distinct reason of a policy's referral with the keyword that starts leftmost in it, the longer one first.
WITH r AS (
    SELECT DISTINCT policy_number, created, trim(unnest(regexp_split_to_array(description, '; |\. '))) AS reason FROM referrals
)
SELECT policy_number, created, reason,
       coalesce((SELECT kw FROM (VALUES ('LOSS'), ('COASTAL'), ('VEHICLE'), ('CREDIT')) k(kw) WHERE contains(reason, kw)
                 ORDER BY strpos(reason, kw), length(kw) DESC LIMIT 1), 'OTHER') AS category
FROM r WHERE reason <> ''
