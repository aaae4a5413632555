-- Each batch date with its first successful header by batch number.
SELECT batch_date, batch_no AS ready_batch_no, created_at AS ready_at FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY batch_no) AS rn
    FROM batch_headers WHERE success_failure = 'S') WHERE rn = 1
