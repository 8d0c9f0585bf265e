-- uses: graded_history
WITH trials AS (
    SELECT (pair // 11)::INT AS prob_step, (pair % 11)::INT AS score_limit, is_extreme,
           precip >= precip_limit OR coalesce(probability >= (pair // 11) / 20, false) OR live_score >= pair % 11 AS red
    FROM (SELECT is_extreme, precip, precip_limit, probability, live_score, unnest(range(231)) AS pair FROM graded_history)
)
SELECT prob_step, score_limit, prob_step / 20 AS prob_limit,
       count(*) FILTER (red AND is_extreme = 1) AS caught_extremes,
       count(*) FILTER (red AND is_extreme = 0) AS false_alarms,
       count(*) FILTER (NOT red AND is_extreme = 1) AS missed_extremes
FROM trials
GROUP BY ALL
