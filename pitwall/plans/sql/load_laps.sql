WITH sessions AS (
    SELECT DISTINCT series_id, season, round, session_type, session_key
    FROM {meeting_rounds} JOIN {pending_rounds} USING (series_id, season, round)
    JOIN {scan_sessions} USING (series_id, meeting_key)
    JOIN {complete_sessions} USING (series_id, session_key)
    WHERE source = 'timing' AND wanted
), laps AS (
    SELECT l.*, compound, fresh_tyre
    FROM {valid_laps} l JOIN {lap_compounds} USING (response_id, pos)
)
SELECT series_id, season, round, session_type, api_driver_id, lap_number, lap_time_ms,
       sector1_ms, sector2_ms, sector3_ms, compound, fresh_tyre
FROM sessions JOIN laps USING (series_id, session_key)
JOIN {resolve_drivers} USING (series_id, session_key, driver_number)
ANTI JOIN (
    SELECT s.series_id, season, round, session_type, api_driver_id, lap_number
    FROM lap_times JOIN {placed_sessions} s USING (session_id) JOIN drivers USING (driver_id)
) USING (series_id, season, round, session_type, api_driver_id, lap_number)
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round, session_type, api_driver_id, lap_number
    ORDER BY session_key, pos
) = 1
