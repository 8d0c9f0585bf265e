-- uses: forecast_rows, calendar_features
SELECT year, season, count(*) FILTER (probability IS NULL) AS unscored_rows,
       count(*) FILTER (is_extreme = 0 AND NOT flagged) AS tn, count(*) FILTER (is_extreme = 0 AND flagged) AS fp,
       count(*) FILTER (is_extreme = 1 AND NOT flagged) AS fn, count(*) FILTER (is_extreme = 1 AND flagged) AS tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       (sum(mean_rank * is_extreme) FILTER (probability IS NOT NULL) - (tp + fn) * (tp + fn + 1) / 2)
         / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
FROM (
    SELECT *, probability >= 0.3::DOUBLE AS flagged, (rank() OVER slice + count(*) OVER slice) / 2 AS mean_rank
    FROM forecast_rows
    JOIN calendar_features USING (seq)
    WINDOW slice AS (PARTITION BY year, season ORDER BY probability NULLS LAST)
)
GROUP BY year, season
