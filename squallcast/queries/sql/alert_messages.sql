-- uses: graded_feed
SELECT situation_id, station_id,
       coalesce(round((probability * 100)::DECIMAL(30, 6), 2) || '%', 'unavailable') AS probability_text,
       coalesce(live_score::VARCHAR, 'unavailable') AS score_text,
       coalesce(round(precip::DECIMAL(30, 6), 2) || ' mm', 'unavailable') AS precip_text,
       round(temp_max::DECIMAL(30, 6), 2) || ' °C' AS temp_max_text,
       round(wind_max::DECIMAL(30, 6), 2)::VARCHAR AS wind_text,
       wet_days::VARCHAR AS streak_text,
       'RED: extreme weather warning for station ' || station_id AS subject,
       concat_ws(
           chr(10),
           'Status: RED',
           'Probability of an extreme event: ' || probability_text,
           'Risk score: ' || score_text,
           'Precipitation: ' || precip_text,
           'Maximum temperature: ' || temp_max_text,
           'Maximum wind speed: ' || wind_text,
           'Wet days in a row: ' || streak_text,
           'Review this station''s reports and keep watching how conditions develop.'
       ) AS body
FROM graded_feed
WHERE status = 'RED'
