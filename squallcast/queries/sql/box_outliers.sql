-- uses: fenced_readings
SELECT seq, measure, station_id, obs_ts, is_extreme, reading, if(reading < low_fence, 'low', 'high') AS side,
       if(reading < low_fence, low_fence, high_fence) AS fence
FROM fenced_readings
WHERE reading NOT BETWEEN low_fence AND high_fence
