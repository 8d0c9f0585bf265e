-- uses: graded_feed
SELECT situation_id, station_id, probability * 100 AS probability_pct,
       CASE WHEN probability >= 0.8::DOUBLE THEN 'red' WHEN probability >= 0.6::DOUBLE THEN 'orange'
            WHEN probability >= 0.4::DOUBLE THEN 'yellow' WHEN probability >= 0 THEN 'lightgreen'
       END AS probability_band,
       live_score,
       ['lightgreen', 'yellow', 'orange', 'orange', 'red', 'red', 'red'][live_score + 1] AS score_band
FROM graded_feed
