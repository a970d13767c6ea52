WITH responses AS MATERIALIZED (
    SELECT if(endpoint IN ('calendar', 'race', 'results'), 'results', 'timing') AS source,
           response_id, series_id, endpoint, request, request.session_key, outcome
    FROM {feed_outcomes}
    UNION ALL BY NAME
    SELECT 'weather' AS source, response_id, latitude, longitude, start_date, end_date, outcome
    FROM {weather_outcomes}
), asking_rounds AS (
    SELECT source, response_id, series_id, request.season, request.round
    FROM responses WHERE endpoint = 'results'
    UNION ALL
    SELECT source, responses.response_id, series_id, season, round
    FROM {meeting_rounds} JOIN {scan_sessions} USING (series_id, meeting_key)
    JOIN responses USING (series_id, session_key)
    WHERE source = 'timing'
    UNION ALL
    SELECT source, response_id, races.series_id, season, round
    FROM races JOIN circuits USING (circuit_id) JOIN {weekend_windows} USING (race_id)
    JOIN responses USING (latitude, longitude, start_date, end_date)
), asked AS (
    SELECT source, response_id, bool_or(
        write_count IS NULL OR [season, round] > [coalesce(last_season, 0), coalesce(last_round, 0)]
    ) AS is_pending
    FROM asking_rounds LEFT JOIN {load_progress} USING (series_id, source)
    WHERE season IS NOT NULL AND round IS NOT NULL
    GROUP BY ALL
)
SELECT source AS feed, response_id, CASE
    WHEN outcome = 'superseded' THEN outcome
    WHEN outcome <> 'current' THEN 'unreadable'
    WHEN endpoint IN ('calendar', 'race', 'meetings', 'sessions', 'drivers') THEN 'listed'
    WHEN is_pending THEN 'pending'
    WHEN NOT is_pending THEN 'passed'
    ELSE 'unplaced'
END AS state
FROM responses LEFT JOIN asked USING (source, response_id)
