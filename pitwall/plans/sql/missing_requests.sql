WITH meetings AS (
    SELECT series_id, season, round, meeting_key
    FROM {meeting_rounds} JOIN {pending_rounds} USING (series_id, season, round)
    WHERE source = 'timing'
)
SELECT series_id, season, round, 'results' AS endpoint
FROM {pending_rounds}
ANTI JOIN (FROM {current_lists} WHERE endpoint = 'results') USING (series_id, season, round)
WHERE source = 'results'
UNION BY NAME
SELECT *, 'sessions' AS endpoint
FROM meetings
ANTI JOIN (FROM {current_lists} WHERE endpoint = 'sessions') USING (series_id, meeting_key)
UNION BY NAME
SELECT *
FROM (
    SELECT series_id, season, round, session_key, unnest(['drivers', 'laps', 'stints']) AS endpoint
    FROM meetings JOIN {scan_sessions} USING (series_id, meeting_key)
    WHERE wanted
) ANTI JOIN {current_lists} USING (series_id, session_key, endpoint)
UNION BY NAME
SELECT series_id, season, round, 'weather' AS endpoint, latitude, longitude, start_date, end_date
FROM {weather_targets}
ANTI JOIN (FROM {weather_outcomes} WHERE outcome = 'current')
USING (latitude, longitude, start_date, end_date)
WHERE skip_reason IS NULL
UNION BY NAME
SELECT series_id, season, round, 'race' AS endpoint
FROM {weather_targets}
ANTI JOIN (FROM {current_lists} WHERE endpoint = 'race') USING (series_id, season, round)
WHERE skip_reason = 'no_coordinates'
UNION BY NAME
SELECT lists.series_id, request.season, endpoint
FROM {feed_outcomes} lists
LEFT JOIN {load_progress} cursors ON cursors.series_id = lists.series_id
    AND source = if(endpoint = 'calendar', 'results', 'timing')
WHERE endpoint IN ('calendar', 'meetings') AND request.season >= coalesce(last_season, 0)
GROUP BY ALL
HAVING count(failure) = count(*)
