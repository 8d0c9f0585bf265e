-- uses: clean_observations
SELECT seq, station_id, obs_ts,
       lag(precip, 1) OVER series AS precip_lag1, lag(precip, 2) OVER series AS precip_lag2,
       lag(precip, 3) OVER series AS precip_lag3, lag(precip, 7) OVER series AS precip_lag7,
       lag(wind_max, 1) OVER series AS wind_lag1, lag(wind_max, 2) OVER series AS wind_lag2,
       lag(wind_max, 3) OVER series AS wind_lag3
FROM clean_observations
WINDOW series AS (PARTITION BY station_id ORDER BY row_pos)
