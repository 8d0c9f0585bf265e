-- uses: clean_observations, risk_labels
-- Processed rows with their supplied probability.
SELECT *
FROM clean_observations
JOIN risk_labels USING (seq, station_id, obs_ts)
LEFT JOIN (SELECT DISTINCT * FROM forecasts WHERE probability BETWEEN 0 AND 1) USING (seq)
