-- The sessions after the merge. New ids are open, so they are null here.
SELECT series_id, season, round, session_type, session_id, track_temp, humidity, wind_speed, is_new
FROM (
    SELECT *, false AS is_new FROM {placed_sessions}
    UNION ALL BY NAME
    SELECT series_id, season, round, session_type, session_key, track_temp, humidity, wind_speed,
           true AS is_new
    FROM {meeting_rounds} JOIN {scan_sessions} USING (series_id, meeting_key)
    LEFT JOIN {session_weather} USING (series_id, session_key)
    WHERE wanted
)
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round, session_type ORDER BY is_new, session_key
) = 1
