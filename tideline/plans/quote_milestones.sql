-- Each policy's first status event and first active (A) event.
SELECT policy_number, min(date_entered) AS first_event,
       min(date_entered) FILTER (WHERE status = 'A') AS first_active
FROM status_events GROUP BY policy_number
