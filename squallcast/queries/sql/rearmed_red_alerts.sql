-- uses: graded_feed
WITH ordered AS (
    SELECT *, coalesce(lag(status) OVER feed, stored_status) AS previous_status,
           count(*) FILTER (status <> 'RED') OVER feed AS calm_so_far
    FROM graded_feed
    WINDOW feed AS (PARTITION BY station_id ORDER BY observed_at, situation_id)
), reds AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, calm_so_far) AS red_run FROM ordered WHERE status = 'RED'
)
SELECT situation_id, station_id, observed_at, previous_status,
       row_number() OVER (PARTITION BY station_id ORDER BY observed_at, situation_id) AS alert_no, red_run
FROM reds
WHERE previous_status IS DISTINCT FROM 'RED'
