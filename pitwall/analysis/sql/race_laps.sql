-- The first report of each timed lap of a race, laps out of the pits included.
SELECT *, try_cast(trunc(lap_sec * 1000) AS BIGINT) AS lap_time_ms
FROM {scan_laps}
SEMI JOIN (FROM {scan_sessions} WHERE wanted AND session_type = 'R') USING (series_id, session_key)
WHERE driver_number IS NOT NULL AND lap_number > 0 AND lap_time_ms > 0
QUALIFY row_number()
    OVER (PARTITION BY series_id, session_key, driver_number, lap_number ORDER BY pos) = 1
