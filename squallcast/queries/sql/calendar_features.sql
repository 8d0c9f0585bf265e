-- uses: clean_observations
SELECT seq, station_id, obs_ts, year(obs_ts)::INT AS year, month(obs_ts)::INT AS month,
       dayofyear(obs_ts)::INT AS day_of_year, week(obs_ts)::INT AS iso_week,
       [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(obs_ts)] AS season, temp_max - temp_min AS temp_range
FROM clean_observations
