-- uses: usable_cases
WITH ranked AS (
    SELECT *, (rank() OVER candidate + count(*) OVER candidate) / 2 AS mean_rank
    FROM usable_cases
    WINDOW candidate AS (PARTITION BY station_id, split_name, model_name ORDER BY probability)
), judged AS (
    SELECT station_id, split_name, model_name,
           coalesce(sum(outcome * predicted) / nullif(sum(outcome), 0), 0) AS recall,
           coalesce(2 * sum(outcome * predicted) / nullif(sum(outcome + predicted), 0), 0) AS f1,
           (sum(mean_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
             / nullif(sum(outcome) * sum(1 - outcome), 0) AS roc_auc,
           count(*) AS cases
    FROM ranked
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY station_id) AS candidates
FROM judged
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY recall DESC, f1 DESC, roc_auc DESC NULLS LAST, split_name DESC, model_name
) = 1
