-- Each claim with the newest policy version loaded strictly before its loss date.
WITH p AS (
    SELECT c.claim_number, v.version_id, v.run_date,
           row_number() OVER (PARTITION BY c.claim_number ORDER BY v.run_date DESC NULLS LAST,
                                                                    v.version_id DESC NULLS LAST) AS rn
    FROM claims c LEFT JOIN policy_versions v ON v.policy_number = c.policy_number AND v.run_date < c.loss_date
)
SELECT claim_number, version_id, run_date FROM p WHERE rn = 1
