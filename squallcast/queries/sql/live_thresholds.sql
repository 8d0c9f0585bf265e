-- uses: clean_observations
SELECT station_id, count(*) AS processed_rows,
       round(quantile_cont(precip, 0.90), 6) AS precip_q90,
       round(quantile_cont(wind_max, 0.90), 6) AS wind_max_q90,
       round(quantile_cont(temp_max, 0.95), 6) AS temp_max_q95,
       round(quantile_cont(temp_min, 0.05), 6) AS temp_min_q05
FROM clean_observations
WHERE row_pos > 14 AND remark IS NOT NULL
GROUP BY ALL
