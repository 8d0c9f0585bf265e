-- uses: current_rows, live_thresholds
WITH replaced AS (
    SELECT station_id, wish.scenario_id AS scenario_id, seq, wet_streak, precip_limit, score_limit,
           if(isfinite(wish.temp_min), wish.temp_min, temp_min) AS temp_min,
           if(isfinite(wish.temp_max), wish.temp_max, temp_max) AS temp_max,
           if(isfinite(wish.wind_max), wish.wind_max, wind_max) AS wind_max,
           if(isfinite(wish.precip), wish.precip, precip) AS precip
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios)) AS wish FROM current_rows)
)
SELECT station_id, scenario_id, seq, temp_min, temp_max, wind_max, precip, temp_max - temp_min AS temp_range,
       2 * (precip >= precip_limit)::INT + (wind_max >= wind_max_q90)::INT + (temp_max >= temp_max_q95)::INT
         + (temp_min <= temp_min_q05)::INT + (wet_streak >= 3)::INT AS live_score,
       precip >= precip_limit OR live_score >= score_limit AS red_by_rules
FROM replaced
JOIN live_thresholds USING (station_id)
