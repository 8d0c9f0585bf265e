-- uses: forecast_rows
WITH months AS (
    SELECT station_id,
           last_day(unnest(generate_series(date_trunc('month', min(obs_ts)), max(obs_ts), INTERVAL 1 MONTH))) AS month_end
    FROM forecast_rows
    GROUP BY station_id
)
SELECT station_id, month_end, count(seq) AS row_count, coalesce(sum(precip), 0) AS precip_total,
       count(*) FILTER (is_extreme = 1) AS extreme_events, avg(risk_score) AS mean_risk_score
FROM months
LEFT JOIN (SELECT *, last_day(obs_ts) AS month_end FROM forecast_rows) USING (station_id, month_end)
GROUP BY ALL
