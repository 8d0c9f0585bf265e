-- uses: rows_in_period
SELECT seq, station_id, obs_ts, precip, probability, risk_score, precip_limit, prob_limit, score_limit,
       precip >= precip_limit AS precip_alert, coalesce(probability >= prob_limit, false) AS prob_alert,
       risk_score >= score_limit AS score_alert, if(precip_alert, 'above threshold', 'normal') AS precip_class
FROM rows_in_period
