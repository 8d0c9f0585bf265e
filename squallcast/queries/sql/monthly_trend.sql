-- uses: rows_in_period
WITH months AS (
    SELECT station_id, prob_limit,
           last_day(unnest(generate_series(date_trunc('month', min(obs_ts)), max(obs_ts), INTERVAL 1 MONTH))) AS month_end
    FROM rows_in_period
    GROUP BY station_id, prob_limit
)
SELECT station_id, month_end, coalesce(sum(precip), 0) AS precip_total,
       count(*) FILTER (is_extreme = 1) AS extreme_events, avg(probability) AS mean_probability,
       avg(risk_score) AS mean_risk_score, months.prob_limit
FROM months
LEFT JOIN (SELECT *, last_day(obs_ts) AS month_end FROM rows_in_period) USING (station_id, month_end)
GROUP BY ALL
