-- uses: requested_rows
SELECT request_id, station_id, seq, obs_ts, temp_min, temp_max, wind_max, precip, wet_streak, risk_score
FROM requested_rows
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY obs_ts DESC, seq DESC) = 1
