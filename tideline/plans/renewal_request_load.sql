-- Per posting date the renewal requests that the file headers announce against those loaded, each line once.
WITH loaded AS (
    SELECT posting_date, count(*) AS n FROM (SELECT DISTINCT file_name, line_no FROM renewal_requests)
    JOIN renewal_request_files USING (file_name) GROUP BY posting_date
)
SELECT posting_date, count(*) AS files, CAST(sum(record_count) AS BIGINT) AS record_count, coalesce(any_value(n), 0) AS loaded,
       sum(record_count) = coalesce(any_value(n), 0) AS balanced
FROM renewal_request_files LEFT JOIN loaded USING (posting_date) GROUP BY posting_date
