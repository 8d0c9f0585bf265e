-- uses: feature_vectors, temporal_split
WITH elements AS (
    SELECT seq, station_id, side_80 = 'train' AS is_train, unnest(features) AS value, unnest(range(40)) AS place
    FROM feature_vectors
    JOIN temporal_split USING (seq, station_id)
), scaling AS (
    SELECT place, avg(value) AS mean, if(stddev_pop(value) < 0.000001, 1, stddev_pop(value)) AS deviation
    FROM elements
    WHERE is_train
    GROUP BY ALL
)
SELECT seq, station_id, is_train, list((value - mean) / deviation ORDER BY place) AS scaled
FROM elements
JOIN scaling USING (place)
GROUP BY ALL
