-- uses: forecast_rows, effective_settings
SELECT *
FROM forecast_rows
JOIN effective_settings USING (station_id)
WHERE obs_ts BETWEEN period_from AND period_to
