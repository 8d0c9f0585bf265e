-- uses: usable_cases
-- The rank-sum form of the area, with tied rows at their mean rank.
SELECT split_name, model_name, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
       (sum(mean_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER candidate + count(*) OVER candidate) / 2 AS mean_rank
    FROM usable_cases
    WINDOW candidate AS (PARTITION BY split_name, model_name ORDER BY probability)
)
GROUP BY split_name, model_name
