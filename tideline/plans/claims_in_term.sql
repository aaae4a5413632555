-- Each claim with every term of its policy holding the loss date (inclusive); unmatched claims kept.
WITH t AS (SELECT DISTINCT policy_number, effective, expiration FROM policy_versions)
SELECT c.claim_number, t.effective AS term_effective, t.expiration AS term_expiration
FROM claims c
LEFT JOIN t ON t.policy_number = c.policy_number AND t.effective <= c.loss_date AND c.loss_date <= t.expiration
