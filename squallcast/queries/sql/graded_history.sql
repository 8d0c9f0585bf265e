-- uses: graded_conditions, risk_labels
SELECT seq, is_extreme, graded_conditions.*
FROM graded_conditions
JOIN risk_labels ON origin = 'history' AND seq = id
