-- uses: rows_in_period
SELECT station_id, is_extreme, bin_no, (bin_no - 1) / 16 AS bin_low, bin_no / 16 AS bin_high, count(*) AS row_count
FROM (SELECT *, if(probability = 1, 16, floor(16 * probability) + 1)::INT AS bin_no FROM rows_in_period)
WHERE bin_no IS NOT NULL
GROUP BY ALL
