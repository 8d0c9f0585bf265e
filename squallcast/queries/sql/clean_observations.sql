-- uses: checked_observations
SELECT seq, station_id, row_number() OVER (PARTITION BY station_id ORDER BY parsed_ts, seq) AS row_pos,
       parsed_ts AS obs_ts, temp_min, temp_mean, temp_max, wind_max, greatest(precip, 0) AS precip, remark, source_file
FROM checked_observations
WHERE reason IS NULL
