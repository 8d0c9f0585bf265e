-- uses: forecast_rows, live_thresholds, effective_settings
-- The live score and status of every situation of the feed and of every processed row.
WITH conditions AS (
    SELECT DISTINCT 'feed' AS origin, situation_id AS id, station_id, observed_at, received_at,
           if(isfinite(temp_min), temp_min, NULL) AS temp_min, if(isfinite(temp_max), temp_max, NULL) AS temp_max,
           if(isfinite(wind_max), wind_max, NULL) AS wind_max, if(isfinite(precip), precip, NULL) AS precip,
           wet_days, if(probability BETWEEN 0 AND 1, probability, NULL) AS probability
    FROM situations
    UNION ALL
    SELECT 'history', seq, station_id, obs_ts, NULL, temp_min, temp_max, wind_max, precip, wet_streak, probability
    FROM forecast_rows
), scored AS (
    SELECT conditions.*, precip_limit, coalesce(prob_limit, 0.8) AS prob_limit, score_limit,
           CASE WHEN processed_rows > 0
                THEN if(precip >= precip_limit, 2, 0) + if(wind_max >= wind_max_q90, 1, 0)
                     + if(temp_max >= temp_max_q95, 1, 0) + if(temp_min <= temp_min_q05, 1, 0) + if(wet_days >= 3, 1, 0)
           END AS live_score
    FROM conditions
    LEFT JOIN live_thresholds USING (station_id)
    LEFT JOIN effective_settings USING (station_id)
)
SELECT *,
       CASE WHEN precip >= precip_limit OR probability >= prob_limit OR live_score >= score_limit THEN 'RED'
            WHEN probability >= 0.6::DOUBLE OR live_score = score_limit - 1 THEN 'ORANGE'
            WHEN probability >= 0.4::DOUBLE THEN 'YELLOW'
            ELSE 'NORMAL'
       END AS status,
       CASE status WHEN 'YELLOW' THEN 'gold' WHEN 'NORMAL' THEN 'green' ELSE lower(status) END AS colour
FROM scored
