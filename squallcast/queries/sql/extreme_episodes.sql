-- uses: forecast_rows
SELECT first(seq ORDER BY row_pos) AS first_seq, station_id, min(obs_ts) AS start_ts, max(obs_ts) AS end_ts,
       count(*) AS row_count, sum(precip) AS precip_total, max(risk_score) AS peak_score,
       first(obs_ts ORDER BY risk_score DESC, row_pos) AS peak_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY row_pos)
              - row_number() OVER (PARTITION BY station_id, is_extreme ORDER BY row_pos) AS episode
    FROM forecast_rows
)
WHERE is_extreme = 1
GROUP BY station_id, episode
