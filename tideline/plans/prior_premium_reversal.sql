-- Negative pro-rata premium per coverage of the version before each accepted endorsement or cancellation.
WITH ok AS (
    SELECT DISTINCT batch_no FROM batch_headers WHERE success_failure = 'S'
), ranked AS (
    SELECT b.*, row_number() OVER (PARTITION BY source_seq ORDER BY batch_no) AS rn
    FROM billing_txn b WHERE b.batch_no IN (SELECT batch_no FROM ok)
), acc AS (
    SELECT * REPLACE (rtrim(policy_number) AS policy_number) FROM ranked WHERE rn = 1
), t AS (
    SELECT * FROM acc WHERE trans_type IN ('ENDORSEMENT', 'CANCELLATION') AND term_start IS NOT NULL
), pv AS (
    SELECT t.source_seq, v.run_date, v.line,
           row_number() OVER (PARTITION BY t.source_seq ORDER BY v.run_date DESC, v.version_id DESC) AS rn
    FROM t JOIN policy_versions v ON v.policy_number = t.policy_number AND v.run_date < t.process_date
), prior AS (SELECT * FROM pv WHERE rn = 1),
r15 AS (SELECT policy_number, run_date, item_seq, bool_or(coalesce(rate_class = '15', false)) AS rate15
        FROM risk_units GROUP BY ALL),
x AS (
    SELECT t.source_seq, t.policy_number, t.process_date, p.run_date, c.item_seq, c.cov_code, p.line,
           t.trans_type, t.term_start, r.rate15,
           -(c.cov_prem * CAST(c.factor AS DECIMAL(12,6))) AS x
    FROM t JOIN prior p ON p.source_seq = t.source_seq
    JOIN coverages c ON c.policy_number = t.policy_number AND c.run_date = p.run_date
    LEFT JOIN r15 r ON r.policy_number = t.policy_number AND r.run_date = p.run_date AND r.item_seq = c.item_seq
)
SELECT source_seq, policy_number, process_date, run_date, item_seq, cov_code,
       CAST(CASE WHEN line IN ('06', '07') THEN (CASE WHEN coalesce(rate15, false) THEN round(x, 2) ELSE round(round(x, 2), 0) END)
                 WHEN cov_code >= '990' OR (trans_type = 'CANCELLATION' AND process_date = term_start) THEN round(x, 2)
                 ELSE round(round(x, 2), 0) END AS DECIMAL(18,2)) AS reversal
FROM x
