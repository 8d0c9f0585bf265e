-- uses: graded_feed
WITH timely AS (
    SELECT *
    FROM graded_feed
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_id ORDER BY received_at, situation_id)
)
SELECT situation_id, station_id, observed_at, live_score,
       coalesce(lag(status) OVER (PARTITION BY station_id ORDER BY received_at, situation_id), stored_status)
           AS previous_status
FROM timely
QUALIFY status = 'RED' AND previous_status IS DISTINCT FROM 'RED'
