-- The agency dimension after the newest snapshot is loaded insert-only and retired versions are closed.
-- Yesterday's dimension is built from every snapshot before the newest run date (a version per new or
-- changed tracked fields, numbered by agency and start).  Tonight's new or changed agencies open versions
-- from the run date + 1, numbered after the highest id by agency; the versions they replace lose the
-- current flag and, still open, are closed the day before the new version starts (retired).  Current rows
-- get a load key of agency, tracked fields and start date joined by '|'.
WITH last AS (
    SELECT max(run_date) AS d FROM agency_feed
), s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agency_number, run_date
        ORDER BY name DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
                 zip DESC NULLS LAST, phone DESC NULLS LAST, status DESC NULLS LAST, notes DESC NULLS LAST,
                 license_date DESC NULLS LAST, coastal_allotment DESC NULLS LAST) AS rn_s
      FROM agency_feed) WHERE rn_s = 1
), before AS (
    SELECT * FROM s WHERE run_date < (SELECT d FROM last)
), tonight AS (
    SELECT * FROM s WHERE run_date = (SELECT d FROM last)
), l AS (
    SELECT *, lag(run_date) OVER w AS p_run, lag(name) OVER w AS p_name, lag(street) OVER w AS p_street,
           lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(zip) OVER w AS p_zip,
           lag(phone) OVER w AS p_phone, lag(status) OVER w AS p_status
    FROM before WINDOW w AS (PARTITION BY agency_number ORDER BY run_date)
), opens AS (
    SELECT *, lead(run_date) OVER (PARTITION BY agency_number ORDER BY run_date) AS nxt
    FROM l WHERE p_run IS NULL OR name IS DISTINCT FROM p_name OR street IS DISTINCT FROM p_street
                 OR city IS DISTINCT FROM p_city OR state IS DISTINCT FROM p_state OR zip IS DISTINCT FROM p_zip
                 OR phone IS DISTINCT FROM p_phone OR status IS DISTINCT FROM p_status
), dim AS (
    SELECT row_number() OVER (ORDER BY agency_number, run_date) AS version_id, agency_number, name, street, city,
           state, zip, phone, status, notes, license_date, coastal_allotment,
           CAST(run_date + 1 AS DATE) AS valid_from, coalesce(nxt, DATE '2100-12-31') AS valid_to,
           nxt IS NULL AS is_current
    FROM opens
), changed AS (
    SELECT t.* FROM tonight t LEFT JOIN dim c ON c.agency_number = t.agency_number AND c.is_current
    WHERE c.agency_number IS NULL OR t.name IS DISTINCT FROM c.name OR t.street IS DISTINCT FROM c.street
          OR t.city IS DISTINCT FROM c.city OR t.state IS DISTINCT FROM c.state OR t.zip IS DISTINCT FROM c.zip
          OR t.phone IS DISTINCT FROM c.phone OR t.status IS DISTINCT FROM c.status
), new_rows AS (
    SELECT coalesce((SELECT max(version_id) FROM dim), 0) + row_number() OVER (ORDER BY agency_number) AS version_id,
           agency_number, name, street, city, state, zip, phone, status, notes, license_date, coastal_allotment,
           CAST(run_date + 1 AS DATE) AS valid_from, DATE '2100-12-31' AS valid_to, true AS is_current
    FROM changed
), merged AS (
    SELECT d.* REPLACE (d.is_current AND d.agency_number NOT IN (SELECT agency_number FROM new_rows) AS is_current)
    FROM dim d
    UNION ALL
    SELECT * FROM new_rows
), starts AS (
    SELECT *, max(CASE WHEN is_current THEN valid_from END) OVER (PARTITION BY agency_number) AS cur_start
    FROM merged
), r AS (
    SELECT *, coalesce(NOT is_current AND valid_to = DATE '2100-12-31' AND cur_start IS NOT NULL, false) AS retired
    FROM starts
)
SELECT version_id, agency_number, name, street, city, state, zip, phone, status, notes, license_date,
       coastal_allotment, valid_from,
       CASE WHEN retired THEN CAST(cur_start - 1 AS DATE) ELSE valid_to END AS valid_to, is_current, retired,
       CASE WHEN is_current THEN concat_ws('|', agency_number, coalesce(name, ''), coalesce(street, ''),
                                           coalesce(city, ''), coalesce(state, ''), coalesce(zip, ''),
                                           coalesce(phone, ''), coalesce(status, ''), strftime(valid_from, '%Y%m%d'))
       END AS load_key
FROM r
