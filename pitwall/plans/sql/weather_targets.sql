SELECT race_id, series_id, season, round, latitude, longitude, start_date, end_date,
       CASE WHEN action IS NULL THEN 'no_circuit'
            WHEN action = 'missing' THEN 'no_coordinates'
            WHEN start_date IS NULL THEN 'no_date' END AS skip_reason
FROM races JOIN {pending_rounds} USING (series_id, season, round)
JOIN {weekend_windows} USING (race_id)
LEFT JOIN {backfill_coordinates} USING (circuit_id)
WHERE source = 'weather'
