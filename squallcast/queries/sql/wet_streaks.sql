-- uses: clean_observations
WITH spells AS (
    SELECT *, count(*) FILTER (precip = 0) OVER (PARTITION BY station_id ORDER BY row_pos) AS spell
    FROM clean_observations
), runs AS (
    SELECT *, count(*) FILTER (precip > 0) OVER (PARTITION BY station_id, spell ORDER BY row_pos) AS run
    FROM spells
)
SELECT seq, station_id, obs_ts, (lag(run, 1, 0) OVER series > 0)::INT AS rained_prev,
       (lag(run, 1, 0) OVER series)::INT AS wet_streak
FROM runs
WINDOW series AS (PARTITION BY station_id ORDER BY row_pos)
