-- uses: prepare_observations
SELECT seq, station_id,
       [temp_min, temp_mean, temp_max, wind_max, year, month, day_of_year, iso_week, season, temp_range,
        precip_lag1, precip_lag2, precip_lag3, precip_lag7, precip_sum_3, precip_sum_7, precip_sum_14,
        precip_avg_3, precip_avg_7, precip_avg_14, temp_avg_3, temp_avg_7, temp_avg_14,
        temp_std_3, temp_std_7, temp_std_14, wind_avg_3, wind_avg_7, wind_avg_14, wind_lag1, wind_lag2, wind_lag3,
        rained_prev, wet_streak, is_hot, is_very_hot, is_cold, is_windy, is_heavy_rain, is_persistent_rain] AS features,
       is_extreme
FROM prepare_observations
