-- uses: usable_cases
WITH classes AS (
    SELECT split_name, model_name, class::VARCHAR AS report_row,
           count(*) FILTER (outcome = class AND predicted = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision,
           coalesce(hits / nullif(count(*) FILTER (outcome = class), 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (outcome = class) AS support
    FROM (SELECT *, unnest(list_distinct([outcome, predicted])) AS class FROM usable_cases)
    GROUP BY split_name, model_name, class
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT split_name, model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT split_name, model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT split_name, model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY split_name, model_name
