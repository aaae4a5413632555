-- Each distinct status event with the same policy's preceding event.
WITH e AS (SELECT DISTINCT policy_number, date_entered, status FROM status_events)
SELECT policy_number, date_entered, status, lag(status) OVER w AS prev_status, lag(date_entered) OVER w AS prev_entered
FROM e WINDOW w AS (PARTITION BY policy_number ORDER BY date_entered, status)
