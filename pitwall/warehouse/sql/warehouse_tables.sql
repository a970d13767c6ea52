WITH ids(table_name, list) AS (
    SELECT 'progress_log', list(write_id) FROM progress_log
    UNION ALL SELECT 'circuits', list(circuit_id) FROM circuits
    UNION ALL SELECT 'drivers', list(driver_id) FROM drivers
    UNION ALL SELECT 'constructors', list(constructor_id) FROM constructors
    UNION ALL SELECT 'races', list(race_id) FROM races
    UNION ALL SELECT 'race_results', list(result_id) FROM race_results
    UNION ALL SELECT 'race_sessions', list(session_id) FROM race_sessions
    UNION ALL SELECT 'lap_times', list(lap_id) FROM lap_times
    UNION ALL SELECT 'race_weather', list(weather_id) FROM race_weather
    UNION ALL SELECT 'nationalities', list(name_id) FROM lookup_names WHERE kind = 'nationality'
    UNION ALL SELECT 'statuses', list(name_id) FROM lookup_names WHERE kind = 'status'
    UNION ALL SELECT 'session_types', list(name_id) FROM lookup_names WHERE kind = 'session_type'
    UNION ALL SELECT 'compounds', list(name_id) FROM lookup_names WHERE kind = 'compound'
    UNION ALL SELECT 'race_names', list(name_id) FROM lookup_names WHERE kind = 'race_name'
)
SELECT table_name, coalesce(len(list), 0) AS row_count,
       list_min(list) AS min_id, list_max(list) AS max_id
FROM ids
