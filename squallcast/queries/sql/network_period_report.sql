-- uses: forecast_rows, live_thresholds
WITH period AS (
    SELECT *, if(precip >= 20, 2, 0) + (wind_max >= wind_max_q90)::INT + (temp_max >= temp_max_q95)::INT
              + (temp_min <= temp_min_q05)::INT + (wet_streak >= 3)::INT AS points
    FROM forecast_rows
    JOIN live_thresholds USING (station_id)
    WHERE obs_ts BETWEEN '2025-03-01' AND '2025-10-31'
)
SELECT station_id, count(seq) AS period_rows, count(*) FILTER (is_extreme = 1) AS extreme_events,
       count(*) FILTER (precip >= 20) AS precip_alerts, count(*) FILTER (probability >= 0.7::DOUBLE) AS prob_alerts,
       count(*) FILTER (risk_score >= 3) AS score_alerts, arg_max(seq, row_pos) AS seq, max(obs_ts) AS obs_ts,
       arg_max(points, row_pos) AS live_score,
       arg_max(CASE WHEN precip >= 20 OR probability >= 0.7::DOUBLE OR points >= 3 THEN 'RED'
                    WHEN probability >= 0.6::DOUBLE OR points = 2 THEN 'ORANGE'
                    WHEN probability >= 0.4::DOUBLE THEN 'YELLOW'
                    ELSE 'NORMAL'
               END, row_pos) AS status,
       if(period_rows = 0, 'empty_period', NULL) AS notice
FROM live_thresholds
LEFT JOIN period USING (station_id)
GROUP BY station_id
