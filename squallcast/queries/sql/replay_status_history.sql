-- uses: graded_history
SELECT station_id, year(observed_at)::INT AS year,
       count(*) FILTER (status = 'RED') AS red_rows, count(*) FILTER (status = 'ORANGE') AS orange_rows,
       count(*) FILTER (status = 'YELLOW') AS yellow_rows, count(*) FILTER (status = 'NORMAL') AS normal_rows,
       count(*) FILTER (precip >= precip_limit) AS by_precip,
       count(*) FILTER (probability >= prob_limit) AS by_probability,
       count(*) FILTER (live_score >= score_limit) AS by_score,
       count(*) FILTER (probability >= prob_limit AND precip < precip_limit AND live_score < score_limit)
           AS by_probability_only,
       count(*) FILTER (is_extreme = 1 AND status <> 'RED') AS missed_extremes
FROM graded_history
GROUP BY ALL
