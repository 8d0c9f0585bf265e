-- uses: clean_observations, live_thresholds, effective_settings
SELECT station_id,
       CASE WHEN raw_rows IS NULL THEN 'no_observations'
            WHEN clean_rows IS NULL THEN 'no_clean_rows'
            WHEN processed_rows IS NULL THEN 'no_processed_rows'
            WHEN period_start > period_end THEN 'reversed_period'
            ELSE 'empty_period'
       END AS reason,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(clean_rows, 0) AS clean_rows,
       coalesce(processed_rows, 0) AS processed_rows, first_ts, last_ts, period_start, period_end
FROM (SELECT station_id, count(*) AS raw_rows FROM observations GROUP BY ALL)
LEFT JOIN (SELECT station_id, count(*) AS clean_rows FROM clean_observations GROUP BY ALL) USING (station_id)
LEFT JOIN live_thresholds USING (station_id)
LEFT JOIN effective_settings USING (station_id)
FULL JOIN stations USING (station_id)
WHERE coalesce(period_rows, 0) = 0
