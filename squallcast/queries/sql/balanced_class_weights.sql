-- uses: risk_labels, temporal_split
WITH training AS (
    SELECT '80/20' AS split_name, seq FROM temporal_split WHERE side_80 = 'train'
    UNION ALL
    SELECT '70/30', seq FROM temporal_split WHERE side_70 = 'train'
)
SELECT split_name, is_extreme, (sum(count(*)) OVER split)::BIGINT AS train_rows, count(*) AS class_rows,
       train_rows / (count(*) OVER split * class_rows) AS weight
FROM training
JOIN risk_labels USING (seq)
GROUP BY split_name, is_extreme
WINDOW split AS (PARTITION BY split_name)
