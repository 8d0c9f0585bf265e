-- uses: clean_observations, calendar_features, lag_features, rolling_features, wet_streaks, risk_labels
SELECT clean_observations.* EXCLUDE (row_pos),
       calendar_features.* EXCLUDE (seq, station_id, obs_ts),
       precip_lag1, precip_lag2, precip_lag3, precip_lag7,
       rolling_features.* EXCLUDE (seq, station_id),
       wind_lag1, wind_lag2, wind_lag3, rained_prev,
       risk_labels.* EXCLUDE (seq, station_id, obs_ts)
FROM clean_observations
JOIN calendar_features USING (seq)
JOIN lag_features USING (seq)
JOIN rolling_features USING (seq)
JOIN wet_streaks USING (seq)
JOIN risk_labels USING (seq)
