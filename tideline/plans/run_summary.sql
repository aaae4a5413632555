-- Run summary per routine and day.  The policy load runs once per run date, from its first to its last
-- loaded row, status OK; the billing load runs once per batch, from its first loaded row (else the header
-- time) to its header, with the header's status (S OK, F ERROR, else UNKNOWN).
WITH runs AS (
    SELECT 'policy_load' AS routine, run_date AS run_day, min(loaded_at) AS started, max(loaded_at) AS ended,
           'OK' AS status
    FROM policy_versions GROUP BY run_date
    UNION ALL
    SELECT 'billing_load', h.batch_date, coalesce(r.started, h.created_at), h.created_at,
           CASE h.success_failure WHEN 'S' THEN 'OK' WHEN 'F' THEN 'ERROR' ELSE 'UNKNOWN' END
    FROM batch_headers h
    LEFT JOIN (SELECT batch_no, min(loaded_at) AS started FROM billing_txn GROUP BY batch_no) r
           ON r.batch_no = h.batch_no
)
SELECT routine, run_day, min(started) AS started, max(ended) AS ended, count(*) AS runs,
       arg_max(status, ended) AS last_status,
       CAST(floor(epoch(max(ended))) - floor(epoch(min(started))) AS BIGINT) AS duration_seconds
FROM runs GROUP BY routine, run_day
