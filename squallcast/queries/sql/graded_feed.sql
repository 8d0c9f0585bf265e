-- uses: graded_conditions
SELECT id AS situation_id, * EXCLUDE (id), string_split(state_line, '|')[1] AS stored_status
FROM graded_conditions
LEFT JOIN alert_states USING (station_id)
WHERE origin = 'feed'
