SELECT response_id, pos, series_id, session_key, driver_number, lap_number, lap_time_ms,
       api_driver_id, driver_id
FROM {valid_laps} JOIN {resolve_drivers} USING (series_id, session_key, driver_number)
