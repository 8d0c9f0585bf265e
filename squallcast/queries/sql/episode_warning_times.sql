-- uses: graded_history
WITH numbered AS (
    SELECT station_id, seq, observed_at AS obs_ts, is_extreme, status = 'RED' AS is_red,
           row_number() OVER (PARTITION BY station_id ORDER BY observed_at, seq) AS place
    FROM graded_history
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY station_id, is_extreme ORDER BY place) AS episode,
           place - row_number() OVER (PARTITION BY station_id, is_red ORDER BY place) AS run
    FROM numbered
), episodes AS (
    SELECT first(seq ORDER BY place) AS first_seq, station_id, min(obs_ts) AS start_ts, count(*) AS row_count,
           count(*) FILTER (is_red) AS red_rows, min(place) AS start_place, min(run_start) FILTER (is_red) AS place
    FROM (SELECT *, min(place) OVER (PARTITION BY station_id, is_red, run) AS run_start FROM runs)
    WHERE is_extreme = 1
    GROUP BY station_id, episode
)
SELECT first_seq, station_id, start_ts, row_count, red_rows, seq AS warning_seq, obs_ts AS warning_ts,
       date_diff('second', obs_ts, start_ts) AS lead_seconds,
       CASE sign(place - start_place) WHEN -1 THEN 'ahead' WHEN 0 THEN 'at_start' WHEN 1 THEN 'late' ELSE 'missed'
       END AS timing
FROM episodes
LEFT JOIN numbered USING (station_id, place)
