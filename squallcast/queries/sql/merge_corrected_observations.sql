-- uses: checked_observations
SELECT station_id, parsed_ts AS obs_ts, seq, temp_min, temp_mean, temp_max, wind_max, greatest(precip, 0) AS precip,
       source_file, received_at
FROM checked_observations
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id, parsed_ts ORDER BY received_at DESC, seq DESC) = 1
