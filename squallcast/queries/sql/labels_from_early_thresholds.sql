-- uses: clean_observations, rolling_features, risk_labels
WITH series AS (
    SELECT *, row_pos <= floor(count(*) OVER (PARTITION BY station_id) * 0.8::DOUBLE) AS is_early
    FROM clean_observations
    JOIN rolling_features USING (seq, station_id)
), early AS (
    SELECT station_id,
           round(quantile_cont(precip, 0.90), 6) AS heavy,
           round(quantile_cont(precip_sum_7, 0.90), 6) AS persistent,
           round(quantile_cont(temp_max, 0.95), 6) AS very_hot,
           round(quantile_cont(temp_min, 0.10), 6) AS cold,
           round(quantile_cont(wind_max, 0.90), 6) AS windy
    FROM series
    WHERE is_early
    GROUP BY ALL
), rescored AS (
    SELECT seq, station_id, is_early, is_extreme AS full_is_extreme,
           2 * ((precip >= heavy)::INT + (precip_sum_7 >= persistent)::INT) + (temp_max >= very_hot)::INT
             + (temp_min <= cold)::INT + (wind_max >= windy)::INT + (wet_streak >= 3)::INT AS risk_score
    FROM series
    JOIN risk_labels USING (seq, station_id)
    JOIN early USING (station_id)
)
SELECT seq, station_id, is_early, risk_score, (risk_score >= 2)::INT AS is_extreme, full_is_extreme
FROM rescored
