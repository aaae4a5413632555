-- Landed files by the first month end on or after their last run date; a submission's records include its trailer.
WITH records AS (
    SELECT file_name, CASE WHEN regexp_full_match(substr(record, 63, 8), '[0-9]{8}')
                           THEN CAST(try_strptime(substr(record, 63, 8), '%Y%m%d') AS DATE) END AS run_date
    FROM policy_lines
), files AS (
    SELECT file_name, count(*) AS n, min(run_date) AS first_day, max(run_date) AS last_day FROM records GROUP BY file_name
)
SELECT last_day(last_day) AS submit_date, count(*) AS files, CAST(sum(n) + 1 AS BIGINT) AS records,
       min(first_day) AS first_run_date, max(last_day) AS last_run_date,
       last_day(last_day) = (SELECT max(last_day(last_day)) FROM files) AS is_current
FROM files WHERE last_day IS NOT NULL GROUP BY last_day(last_day)
