-- uses: current_rows, graded_history
SELECT station_id, seq, obs_ts, probability * 100 AS probability_pct, precip, wind_max, live_score, extreme_events,
       status, colour, status = 'RED' AND string_split(state_line, '|')[1] IS DISTINCT FROM 'RED' AS alert_sent
FROM current_rows
JOIN (SELECT seq, live_score, status, colour FROM graded_history) USING (seq)
LEFT JOIN alert_states USING (station_id)
