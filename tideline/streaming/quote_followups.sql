-- Quotes not taken up within 30 days, of which the time has run out by the newest status event.
WITH times AS (
    SELECT policy_number, min(date_entered) FILTER (status = 'Q') AS quoted_at,
           min(date_entered) FILTER (status IN ('A', 'I')) AS taken_up_at
    FROM status_events GROUP BY policy_number
)
SELECT policy_number, quoted_at, quoted_at + INTERVAL 720 HOUR AS due_at, taken_up_at FROM times
WHERE quoted_at + INTERVAL 720 HOUR <= (SELECT max(date_entered) FROM status_events)
AND (taken_up_at IS NULL OR taken_up_at > quoted_at + INTERVAL 720 HOUR)
