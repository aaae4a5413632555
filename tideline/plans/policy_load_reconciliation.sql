-- Per run date: policy records landed in the file (by the run date each carries, positions 63-70, when
-- that is a real date) against policy versions loaded (distinct version_id); a missing side counts zero.
WITH landed AS (
    SELECT CAST(try_strptime(t, '%Y%m%d') AS DATE) AS run_date, count(*) AS landed_records
    FROM (SELECT CASE WHEN length(record) >= 63 THEN substr(record, 63, 8) END AS t FROM policy_lines)
    WHERE regexp_full_match(t, '[0-9]{8}') AND try_strptime(t, '%Y%m%d') IS NOT NULL
    GROUP BY 1
), loaded AS (
    SELECT run_date, count(DISTINCT version_id) AS loaded_versions FROM policy_versions GROUP BY run_date
)
SELECT coalesce(l.run_date, v.run_date) AS run_date, coalesce(landed_records, 0) AS landed_records,
       coalesce(loaded_versions, 0) AS loaded_versions,
       coalesce(loaded_versions, 0) - coalesce(landed_records, 0) AS difference,
       coalesce(loaded_versions, 0) = coalesce(landed_records, 0) AS balanced
FROM landed l FULL OUTER JOIN loaded v ON l.run_date = v.run_date
