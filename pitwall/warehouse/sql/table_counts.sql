SELECT 'drivers' AS table_name, count(*) AS row_count FROM drivers
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'race_sessions', count(*) FROM race_sessions
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'race_weather', count(*) FROM race_weather
