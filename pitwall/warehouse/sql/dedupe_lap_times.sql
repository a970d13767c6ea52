SELECT lap_id, session_id, driver_id, lap_number, lap_time_ms, copies, times_differ
FROM {first_copies}
