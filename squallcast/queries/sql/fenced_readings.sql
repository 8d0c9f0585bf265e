-- uses: rows_in_period
-- Each reading of both measures beside the quartiles and fences of its box.
WITH readings AS (
    SELECT seq, 'precip' AS measure, station_id, obs_ts, is_extreme, precip AS reading FROM rows_in_period
    UNION ALL
    SELECT seq, 'temp_max', station_id, obs_ts, is_extreme, temp_max FROM rows_in_period
), boxes AS (
    SELECT station_id, measure, is_extreme,
           quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS median, quantile_cont(reading, 0.75) AS q3
    FROM readings
    GROUP BY ALL
)
SELECT *, round(q1 - 1.5 * (q3 - q1), 6) AS low_fence, round(q3 + 1.5 * (q3 - q1), 6) AS high_fence
FROM readings
JOIN boxes USING (station_id, measure, is_extreme)
