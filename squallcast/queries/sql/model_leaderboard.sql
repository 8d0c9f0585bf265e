-- uses: holdout_metrics, holdout_roc_auc
SELECT split_name, model_name,
       (row_number() OVER (ORDER BY recall DESC, f1 DESC, roc_auc DESC NULLS LAST, split_name DESC, model_name))::INT AS place,
       place = 1 AS is_best, accuracy, balanced_accuracy, precision, recall, f1, roc_auc, mcc,
       0.3::DOUBLE AS threshold, tn, fp, fn, tp
FROM holdout_metrics
JOIN holdout_roc_auc USING (split_name, model_name)
