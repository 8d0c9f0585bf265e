-- uses: usable_cases
SELECT split_name, model_name,
       count(*) FILTER (outcome = 0 AND predicted = 0) AS tn, count(*) FILTER (outcome = 0 AND predicted = 1) AS fp,
       count(*) FILTER (outcome = 1 AND predicted = 0) AS fn, count(*) FILTER (outcome = 1 AND predicted = 1) AS tp,
       (tp + tn) / count(*) AS accuracy,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       if(count(DISTINCT outcome) = 2 AND count(DISTINCT predicted) = 2, corr(outcome, predicted), 0) AS mcc
FROM usable_cases
GROUP BY split_name, model_name
