-- uses: clean_observations, rolling_features, wet_streaks, label_thresholds
SELECT seq, station_id, obs_ts, wet_streak,
       (temp_max >= temp_max_q90)::INT AS is_hot,
       (temp_max >= temp_max_q95)::INT AS is_very_hot,
       (temp_min <= temp_min_q10)::INT AS is_cold,
       (wind_max >= wind_max_q90)::INT AS is_windy,
       (precip >= precip_q90)::INT AS is_heavy_rain,
       (precip_sum_7 >= precip_sum_7_q90)::INT AS is_persistent_rain,
       2 * (is_heavy_rain + is_persistent_rain) + is_very_hot + is_cold + is_windy + (wet_streak >= 3)::INT AS risk_score,
       (risk_score >= 2)::INT AS is_extreme
FROM clean_observations
JOIN rolling_features USING (seq, station_id)
JOIN wet_streaks USING (seq, station_id, obs_ts)
JOIN label_thresholds USING (station_id)
WHERE row_pos > 14 AND remark IS NOT NULL
