-- The dictionaries after the merge. New ids are open, so they are null here.
WITH uses(kind, name) AS (
    SELECT 'nationality', unnest([driver_nationality, constructor_nationality])
    FROM {scan_race_results}
    UNION ALL SELECT 'nationality', country_code FROM {scan_session_drivers}
    UNION ALL SELECT 'status', status FROM {scan_race_results}
    UNION ALL SELECT 'race_name', race_name FROM {scan_race_calendar}
    UNION ALL SELECT 'race_name', meeting_name FROM {meeting_rounds}
    UNION ALL SELECT 'compound', compound FROM {scan_stints}
    UNION ALL SELECT 'session_type', session_type FROM {scan_sessions} WHERE wanted
)
SELECT kind, name, name_id, name_id IS NULL AS is_new, coalesce(used, 0) AS use_count
FROM lookup_names
FULL JOIN (SELECT kind, name, count(*) AS used FROM uses WHERE name IS NOT NULL GROUP BY ALL)
USING (kind, name)
