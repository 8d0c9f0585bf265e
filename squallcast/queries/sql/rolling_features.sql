-- uses: clean_observations
SELECT seq, station_id,
       if(row_pos > 3, sum(precip::DECIMAL(18, 6)) OVER last_3, NULL)::DOUBLE AS precip_sum_3,
       if(row_pos > 7, sum(precip::DECIMAL(18, 6)) OVER last_7, NULL)::DOUBLE AS precip_sum_7,
       if(row_pos > 14, sum(precip::DECIMAL(18, 6)) OVER last_14, NULL)::DOUBLE AS precip_sum_14,
       precip_sum_3 / 3 AS precip_avg_3, precip_sum_7 / 7 AS precip_avg_7, precip_sum_14 / 14 AS precip_avg_14,
       if(row_pos > 3, avg(temp_mean) OVER last_3, NULL) AS temp_avg_3,
       if(row_pos > 7, avg(temp_mean) OVER last_7, NULL) AS temp_avg_7,
       if(row_pos > 14, avg(temp_mean) OVER last_14, NULL) AS temp_avg_14,
       if(row_pos > 3, stddev_samp(temp_mean) OVER last_3, NULL) AS temp_std_3,
       if(row_pos > 7, stddev_samp(temp_mean) OVER last_7, NULL) AS temp_std_7,
       if(row_pos > 14, stddev_samp(temp_mean) OVER last_14, NULL) AS temp_std_14,
       if(row_pos > 3, avg(wind_max) OVER last_3, NULL) AS wind_avg_3,
       if(row_pos > 7, avg(wind_max) OVER last_7, NULL) AS wind_avg_7,
       if(row_pos > 14, avg(wind_max) OVER last_14, NULL) AS wind_avg_14
FROM clean_observations
WINDOW last_3 AS (PARTITION BY station_id ORDER BY row_pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       last_7 AS (PARTITION BY station_id ORDER BY row_pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last_14 AS (PARTITION BY station_id ORDER BY row_pos ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
