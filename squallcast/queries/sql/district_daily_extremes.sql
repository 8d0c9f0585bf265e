-- uses: risk_labels
SELECT coalesce(lower(stations.district), 'unknown') AS district, obs_ts::DATE AS obs_date,
       count(DISTINCT station_id) AS reporting_stations,
       count(DISTINCT station_id) FILTER (is_extreme = 1) AS extreme_stations,
       extreme_stations / reporting_stations AS extreme_share, max(risk_score) AS peak_score,
       first(station_id ORDER BY risk_score DESC, station_id) AS peak_station_id
FROM risk_labels
LEFT JOIN stations USING (station_id)
GROUP BY 1, 2
