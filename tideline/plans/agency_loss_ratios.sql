-- Premium written and claims paid per agency, line and year.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), accepted AS (
    SELECT * FROM billing_txn WHERE batch_no IN (SELECT batch_no FROM ok)
    QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) = 1
), facts AS (
    SELECT rtrim(policy_number) AS policy_number, year(process_date) AS y, written_prem AS prem, 0 AS n, 0 AS paid FROM accepted
    UNION ALL
    SELECT policy_number, year(coalesce(loss_date, reported_date)), 0, 1, coalesce(paid_amount, 0) FROM claims
), current AS (
    SELECT policy_number, agency_number, line FROM policy_versions WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY run_date DESC, version_id DESC) = 1
)
SELECT agency_number, line, y AS year, CAST(sum(prem) AS DECIMAL(28,2)) AS written_prem, CAST(sum(n) AS BIGINT) AS claims,
       CAST(sum(paid) AS DECIMAL(28,2)) AS paid,
       CASE WHEN sum(prem) > 0 THEN CAST(sum(paid) AS DOUBLE) / CAST(sum(prem) AS DOUBLE) END AS loss_ratio
FROM facts LEFT JOIN current USING (policy_number) GROUP BY agency_number, line, y
