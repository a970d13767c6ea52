WITH checked AS (
    SELECT response_id, pos, series_id, 'results' AS endpoint, api_driver_id AS identity,
           CASE WHEN api_driver_id IS NULL THEN 'no_driver'
                WHEN api_constructor_id IS NULL THEN 'no_constructor' END AS fault
    FROM {scan_race_results}
    UNION ALL
    SELECT response_id, pos, series_id, 'laps', driver_number || '/' || lap_number,
           CASE WHEN driver_number IS NULL THEN 'no_car'
                WHEN entered IS NULL THEN 'off_roster'
                WHEN is_pit_out_lap THEN 'pit_out'
                WHEN lap_number IS NULL THEN 'no_lap_number'
                WHEN lap_sec IS NULL THEN 'no_duration' END
    FROM {scan_laps} LEFT JOIN (
        SELECT DISTINCT series_id, session_key, driver_number, true AS entered
        FROM {scan_session_drivers}
    ) USING (series_id, session_key, driver_number)
)
SELECT response_id, pos, series_id, endpoint, coalesce(fault, 'repeat') AS reason
FROM checked
QUALIFY fault IS NOT NULL
     OR pos > min(pos) FILTER (fault IS NULL) OVER (PARTITION BY response_id, identity)
