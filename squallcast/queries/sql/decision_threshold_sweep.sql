-- uses: usable_cases
SELECT split_name, model_name, step, threshold,
       count(*) FILTER (outcome = 0 AND probability < threshold) AS tn,
       count(*) FILTER (outcome = 0 AND probability >= threshold) AS fp,
       count(*) FILTER (outcome = 1 AND probability < threshold) AS fn,
       count(*) FILTER (outcome = 1 AND probability >= threshold) AS tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, step / 20 AS threshold FROM (SELECT *, unnest(range(21))::INT AS step FROM usable_cases))
GROUP BY split_name, model_name, step, threshold
