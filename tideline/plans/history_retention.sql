-- Status events on or after the newest event day minus 90 days, at midnight.
SELECT * FROM status_events
WHERE date_entered >= CAST(CAST((SELECT max(date_entered) FROM status_events) AS DATE) - INTERVAL 90 DAY AS TIMESTAMP)
