-- uses: live_thresholds, risk_labels
WITH chosen AS (
    SELECT station_id,
           if(precip_limit BETWEEN 0 AND 200, precip_limit, precip_q90) AS precip_limit,
           if(prob_limit BETWEEN 0 AND 1, prob_limit, 0.8) AS prob_limit,
           if(score_limit BETWEEN 0 AND 10, score_limit, 2) AS score_limit,
           first_ts, last_ts,
           if(period_start IS NULL OR period_end IS NULL, first_ts, period_start::TIMESTAMP) AS period_from,
           if(period_start IS NULL OR period_end IS NULL, last_ts, period_end::TIMESTAMP) AS period_to
    FROM live_thresholds
    JOIN (SELECT station_id, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts FROM risk_labels GROUP BY ALL)
        USING (station_id)
    LEFT JOIN stations USING (station_id)
)
SELECT chosen.*, count(*) FILTER (obs_ts BETWEEN period_from AND period_to) AS period_rows
FROM chosen
JOIN risk_labels USING (station_id)
GROUP BY ALL
