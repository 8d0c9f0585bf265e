-- uses: rows_in_period
SELECT *, count(*) FILTER (is_extreme = 1) OVER (PARTITION BY station_id) AS extreme_events
FROM rows_in_period
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY station_id)
