-- uses: graded_feed
SELECT situation_id, station_id, observed_at, live_score, status, colour FROM graded_feed
