-- uses: graded_feed, alert_messages
SELECT station_id, situation_id, observed_at, live_score, stored_status AS previous_status, subject, body
FROM graded_feed
JOIN alert_messages USING (situation_id, station_id)
WHERE stored_status IS DISTINCT FROM 'RED'
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at, situation_id) = 1
