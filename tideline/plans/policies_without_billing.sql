-- Policies with versions but no billing transaction in any batch.
SELECT DISTINCT policy_number FROM policy_versions
WHERE policy_number NOT IN (SELECT rtrim(policy_number) FROM billing_txn)
