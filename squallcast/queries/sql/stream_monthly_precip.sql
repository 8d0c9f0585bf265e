-- uses: clean_observations
SELECT station_id, last_day(obs_ts) AS month_end, count(*) AS row_count, count(*) FILTER (precip > 0) AS wet_rows,
       sum(precip) AS precip_total
FROM clean_observations
GROUP BY ALL
