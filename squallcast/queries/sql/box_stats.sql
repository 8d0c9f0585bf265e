-- uses: fenced_readings
SELECT station_id, measure, is_extreme, count(*) AS row_count, q1, median, q3,
       min(reading) FILTER (reading BETWEEN low_fence AND high_fence) AS whisker_low,
       max(reading) FILTER (reading BETWEEN low_fence AND high_fence) AS whisker_high,
       count(*) FILTER (reading NOT BETWEEN low_fence AND high_fence) AS outliers
FROM fenced_readings
GROUP BY ALL
