-- Every raw observation with its parsed time and the first reason to reject it.
SELECT *,
       CASE WHEN parsed_ts IS NULL THEN 'bad_date'
            WHEN NOT coalesce(isfinite(temp_min) AND isfinite(temp_mean) AND isfinite(temp_max)
                              AND isfinite(wind_max) AND isfinite(precip), false) THEN 'missing_reading'
            WHEN least(temp_min, temp_mean, temp_max) <= -50
                 OR greatest(temp_min, temp_mean, temp_max) >= 60 THEN 'out_of_range'
       END AS reason
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(obs_ts, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                     AND trim(obs_ts) NOT LIKE '0000%'
                THEN try_cast(trim(obs_ts) AS TIMESTAMP)
           END AS parsed_ts
    FROM observations
)
