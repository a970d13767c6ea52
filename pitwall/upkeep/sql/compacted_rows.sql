-- The rows that compaction leaves when it keeps three runs and each response lies in one file.
WITH requests AS (
    SELECT DISTINCT series_id, endpoint, request,
           if(endpoint IN ('calendar', 'race', 'results'), 'results', 'timing') AS feed
    FROM feed_responses
)
SELECT 'progress_log' AS table_name, sum(least(moves, 3))::BIGINT AS rows_after
FROM (SELECT count(*) AS moves FROM progress_log GROUP BY series_id, source)
UNION ALL SELECT 'lookup_names', count(*) FROM lookup_names
UNION ALL SELECT 'circuits', count(*) FROM circuits
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'race_sessions', count(*) FROM race_sessions
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'race_weather', count(*) FROM race_weather
UNION ALL SELECT 'unreadable_responses', count(*)
FROM {response_retention} WHERE state = 'unreadable'
UNION ALL SELECT 'manifest/' || feed || '/responses', count(*) FROM requests GROUP BY feed
UNION ALL SELECT 'manifest/weather/responses', count(*)
FROM (SELECT DISTINCT latitude, longitude, start_date, end_date FROM weather_responses)
UNION ALL SELECT 'manifest/results/listed_calendar', count(*) FROM {scan_race_calendar}
UNION ALL SELECT 'manifest/results/listed_race', count(*) FROM {scan_circuit_coordinates}
UNION ALL SELECT 'manifest/timing/listed_meetings', count(*) FROM {meeting_rounds}
UNION ALL SELECT 'manifest/timing/listed_drivers', count(*) FROM {scan_session_drivers}
UNION ALL SELECT 'manifest/timing/listed_sessions', count(*)
FROM {current_lists} LEFT JOIN {scan_sessions} USING (response_id) WHERE endpoint = 'sessions'
UNION ALL SELECT 'manifest/timing/first_appearances', count(DISTINCT (series_id, driver_code))
FROM {scan_session_drivers}
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND driver_code IS NOT NULL
