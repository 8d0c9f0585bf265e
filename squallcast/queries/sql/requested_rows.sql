-- uses: forecast_rows
SELECT request_id, request.station_id, covered.* EXCLUDE (station_id)
FROM report_requests AS request
LEFT JOIN forecast_rows AS covered
    ON covered.station_id = request.station_id
    AND (period_start IS NULL OR period_end IS NULL OR obs_ts BETWEEN period_start::TIMESTAMP AND period_end::TIMESTAMP)
