-- uses: risk_labels
SELECT seq, station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY obs_ts, seq) AS row_pos,
       count(*) OVER (PARTITION BY station_id) AS station_rows,
       if(row_pos <= floor(station_rows * 0.8::DOUBLE), 'train', 'test') AS side_80,
       if(row_pos <= floor(station_rows * 0.7::DOUBLE), 'train', 'test') AS side_70
FROM risk_labels
