-- uses: clean_observations, rolling_features
SELECT station_id, count(*) AS clean_rows,
       round(quantile_cont(precip, 0.90), 6) AS precip_q90,
       round(quantile_cont(temp_max, 0.90), 6) AS temp_max_q90,
       round(quantile_cont(temp_max, 0.95), 6) AS temp_max_q95,
       round(quantile_cont(temp_min, 0.10), 6) AS temp_min_q10,
       round(quantile_cont(wind_max, 0.90), 6) AS wind_max_q90,
       round(quantile_cont(precip_sum_7, 0.90), 6) AS precip_sum_7_q90
FROM clean_observations
JOIN rolling_features USING (seq, station_id)
GROUP BY ALL
