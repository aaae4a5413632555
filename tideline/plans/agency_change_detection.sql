-- I (new or changed tracked field) or U per agency snapshot, against the previous snapshot.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agency_number, run_date
        ORDER BY name DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
                 zip DESC NULLS LAST, phone DESC NULLS LAST, status DESC NULLS LAST, notes DESC NULLS LAST,
                 license_date DESC NULLS LAST, coastal_allotment DESC NULLS LAST) AS rn_s
      FROM agency_feed) WHERE rn_s = 1),
l AS (SELECT *, lag(run_date) OVER w AS p_run, lag(name) OVER w AS p_name, lag(street) OVER w AS p_street,
             lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(zip) OVER w AS p_zip,
             lag(phone) OVER w AS p_phone, lag(status) OVER w AS p_status
      FROM s WINDOW w AS (PARTITION BY agency_number ORDER BY run_date)),
a AS (SELECT *, CASE WHEN p_run IS NULL OR name IS DISTINCT FROM p_name OR street IS DISTINCT FROM p_street
                          OR city IS DISTINCT FROM p_city OR state IS DISTINCT FROM p_state
                          OR zip IS DISTINCT FROM p_zip OR phone IS DISTINCT FROM p_phone
                          OR status IS DISTINCT FROM p_status THEN 'I' ELSE 'U' END AS action FROM l)
SELECT agency_number, run_date, action FROM a
