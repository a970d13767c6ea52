-- The races after the merge. New ids are open, so they are null here.
SELECT series_id, season, round, race_id, race_name, race_date, circuit_name, origin
FROM (
    SELECT *, name AS race_name, 'stored' AS origin, 1 AS priority
    FROM races LEFT JOIN circuits USING (circuit_id)
    LEFT JOIN lookup_names ON name_id = race_name_id
    UNION ALL BY NAME
    SELECT *, 'calendar' AS origin, 2 AS priority FROM {scan_race_calendar}
    UNION ALL BY NAME
    SELECT *, meeting_name AS race_name, circuit_short_name AS circuit_name,
           'timing' AS origin, 3 AS priority
    FROM {meeting_rounds}
)
WHERE season IS NOT NULL AND round IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round ORDER BY priority, response_id, pos
) = 1
