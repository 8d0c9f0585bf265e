-- uses: requested_rows
SELECT request_id, station_id, count(seq) AS row_count, count(*) FILTER (is_extreme = 1) AS extreme_events,
       coalesce(sum(precip::DECIMAL(18, 6)), 0)::DOUBLE AS precip_total, avg(risk_score) AS mean_risk_score
FROM requested_rows
GROUP BY ALL
