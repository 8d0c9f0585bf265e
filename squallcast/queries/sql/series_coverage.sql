-- uses: clean_observations
SELECT station_id, count(*) AS clean_rows, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts,
       count(DISTINCT day) AS days_observed,
       max(day) - min(day) + 1 - count(DISTINCT day) AS days_missing,
       greatest(max(step) - 1, 0) AS longest_gap_days,
       count(DISTINCT day) FILTER (step = 0) AS crowded_days,
       count(*) - count(DISTINCT obs_ts) AS repeated_times
FROM (
    SELECT *, obs_ts::DATE AS day, day - lag(day) OVER (PARTITION BY station_id ORDER BY row_pos) AS step
    FROM clean_observations
)
GROUP BY ALL
