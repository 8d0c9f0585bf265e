-- uses: graded_feed
SELECT station_id, situation_id, observed_at, live_score, status, colour
FROM graded_feed
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, situation_id DESC) = 1
