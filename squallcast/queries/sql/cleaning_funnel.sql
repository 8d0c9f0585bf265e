-- uses: checked_observations, clean_observations
SELECT raw.station_id, raw.source_file, count(*) AS raw_rows,
       count(*) FILTER (reason = 'bad_date') AS bad_date,
       count(*) FILTER (reason = 'missing_reading') AS missing_reading,
       count(*) FILTER (reason = 'out_of_range') AS out_of_range,
       count(*) FILTER (row_pos <= 14) AS warm_up,
       count(*) FILTER (row_pos > 14 AND raw.remark IS NULL) AS missing_extra,
       count(*) FILTER (row_pos > 14 AND raw.remark IS NOT NULL) AS processed_rows,
       count(*) FILTER (reason IS NULL AND raw.precip < 0) AS precip_clipped
FROM checked_observations AS raw
LEFT JOIN clean_observations USING (seq)
GROUP BY ALL
