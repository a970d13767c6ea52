-- What the calendars and the meeting lists say about the pending rounds, in the order it counts.
SELECT *, row_number() OVER (ORDER BY source, season, round, series_id, response_id, pos) AS place
FROM (
    SELECT *, 'results' AS source FROM {scan_race_calendar}
    UNION ALL BY NAME
    SELECT *, meeting_name AS race_name, circuit_short_name AS circuit_name, 'timing' AS source
    FROM {meeting_rounds}
) JOIN {pending_rounds} USING (series_id, source, season, round)
