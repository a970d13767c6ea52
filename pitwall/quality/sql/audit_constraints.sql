WITH keys(table_name, key, also_required) AS (
    SELECT 'lookup_names', kind || '/' || name, 0 FROM lookup_names
    UNION ALL SELECT 'circuits', circuit_name, 0 FROM circuits
    UNION ALL SELECT 'drivers', series_id || '/' || api_driver_id, 0 FROM drivers
    UNION ALL SELECT 'constructors', series_id || '/' || api_constructor_id, 0 FROM constructors
    UNION ALL SELECT 'races', series_id || '/' || season || '/' || round, 0 FROM races
    UNION ALL SELECT 'race_results', race_id || '/' || driver_id, constructor_id FROM race_results
    UNION ALL SELECT 'race_sessions', race_id || '/' || session_type_id, 0 FROM race_sessions
    UNION ALL SELECT 'lap_times', session_id || '/' || driver_id || '/' || lap_number, 0
    FROM lap_times
    UNION ALL SELECT 'race_weather', race_id || '/' || obs_time, 0 FROM race_weather
), uses(table_name, rule, id) AS (
    SELECT 'drivers', 'nationality_id', nationality_id FROM drivers
    UNION ALL SELECT 'constructors', 'nationality_id', nationality_id FROM constructors
    UNION ALL SELECT 'races', 'race_name_id', race_name_id FROM races
    UNION ALL SELECT 'races', 'circuit_id', circuit_id FROM races
    UNION ALL SELECT 'race_results', 'race_id', race_id FROM race_results
    UNION ALL SELECT 'race_results', 'driver_id', driver_id FROM race_results
    UNION ALL SELECT 'race_results', 'constructor_id', constructor_id FROM race_results
    UNION ALL SELECT 'race_results', 'status_id', status_id FROM race_results
    UNION ALL SELECT 'race_sessions', 'race_id', race_id FROM race_sessions
    UNION ALL SELECT 'race_sessions', 'session_type_id', session_type_id FROM race_sessions
    UNION ALL SELECT 'lap_times', 'session_id', session_id FROM lap_times
    UNION ALL SELECT 'lap_times', 'driver_id', driver_id FROM lap_times
    UNION ALL SELECT 'lap_times', 'compound_id', compound_id FROM lap_times
    UNION ALL SELECT 'race_weather', 'race_id', race_id FROM race_weather
)
SELECT table_name, 'required' AS rule, count(*) AS checked_rows,
       count(*) FILTER (key IS NULL OR also_required IS NULL) AS bad_rows
FROM keys GROUP BY ALL
UNION ALL
SELECT table_name, 'unique', count(*), count(key) - count(DISTINCT key) FROM keys GROUP BY ALL
UNION ALL
SELECT table_name, rule, count(*), count(id) FILTER (NOT CASE rule
           WHEN 'circuit_id' THEN id IN (SELECT circuit_id FROM circuits)
           WHEN 'race_id' THEN id IN (SELECT race_id FROM races)
           WHEN 'driver_id' THEN id IN (SELECT driver_id FROM drivers)
           WHEN 'constructor_id' THEN id IN (SELECT constructor_id FROM constructors)
           WHEN 'session_id' THEN id IN (SELECT session_id FROM race_sessions)
           ELSE id IN (SELECT name_id FROM lookup_names) END)
FROM uses GROUP BY table_name, rule
