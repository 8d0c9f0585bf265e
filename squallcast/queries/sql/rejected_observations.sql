-- uses: checked_observations
SELECT seq, station_id, obs_ts AS obs_text, source_file, reason,
       concat_ws(',',
                 if(parsed_ts IS NULL, 'obs_ts', NULL),
                 if(temp_min > -50 AND temp_min < 60, NULL, 'temp_min'),
                 if(temp_mean > -50 AND temp_mean < 60, NULL, 'temp_mean'),
                 if(temp_max > -50 AND temp_max < 60, NULL, 'temp_max'),
                 if(isfinite(wind_max), NULL, 'wind_max'),
                 if(isfinite(precip), NULL, 'precip')) AS bad_columns
FROM checked_observations
WHERE reason IS NOT NULL
