-- Quote facts: quote events (status Q) before the policy's first active event, one row per policy, line and
-- quote day; line 06 only for policies with an uploaded quote.  Channel WEB when any quote of the day was
-- uploaded, else AGENT; the underwriter is the last non-upload user of the day.  One row per vehicle of
-- the policy's first loaded version and driver not excluded from it.  Written: any version in status A or I.
WITH first AS (
    SELECT policy_number, min(CASE WHEN status = 'A' THEN date_entered END) AS first_active
    FROM status_events GROUP BY policy_number
), q AS (
    SELECT e.* FROM status_events e JOIN first f ON f.policy_number = e.policy_number
    WHERE e.status = 'Q' AND (f.first_active IS NULL OR e.date_entered < f.first_active)
), up AS (
    SELECT DISTINCT policy_number FROM q WHERE user_entered = 'WEBUPLOAD'
), days AS (
    SELECT policy_number, line, CAST(date_entered AS DATE) AS quote_day,
           bool_or(user_entered = 'WEBUPLOAD') AS web,
           max(CASE WHEN user_entered <> 'WEBUPLOAD' THEN {'d': date_entered, 'u': user_entered} END).u AS underwriter,
           min(effective) AS effective
    FROM q WHERE line <> '06' OR policy_number IN (SELECT policy_number FROM up)
    GROUP BY policy_number, line, CAST(date_entered AS DATE)
), first_run AS (
    SELECT policy_number, min(run_date) AS run_date FROM policy_versions GROUP BY policy_number
), vehicles AS (
    SELECT r.policy_number, r.vin, r.item_seq FROM risk_units r JOIN first_run USING (policy_number, run_date)
    WHERE r.vin IS NOT NULL
), drivers AS (
    SELECT p.policy_number, p.licence, p.excluded_units FROM parties p JOIN first_run USING (policy_number, run_date)
    WHERE p.name_type = 'DR' AND p.licence IS NOT NULL
), insured AS (
    SELECT DISTINCT v.policy_number, v.vin, d.licence FROM vehicles v
    LEFT JOIN drivers d ON d.policy_number = v.policy_number AND NOT coalesce(d.excluded_units[v.item_seq], false)
), written AS (
    SELECT DISTINCT policy_number FROM policy_versions WHERE status IN ('A', 'I')
)
SELECT d.policy_number, line, quote_day, vin, licence,
       CASE WHEN web THEN 'WEB' ELSE 'AGENT' END AS channel, underwriter, effective,
       w.policy_number IS NOT NULL AS written
FROM days d LEFT JOIN insured i ON i.policy_number = d.policy_number LEFT JOIN written w ON w.policy_number = d.policy_number
