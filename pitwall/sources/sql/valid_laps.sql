SELECT response_id, pos, series_id, session_key, driver_number, lap_number,
       try_cast(trunc(lap_sec * 1000) AS BIGINT) AS lap_time_ms,
       try_cast(trunc(sector1_sec * 1000) AS BIGINT) AS sector1_ms,
       try_cast(trunc(sector2_sec * 1000) AS BIGINT) AS sector2_ms,
       try_cast(trunc(sector3_sec * 1000) AS BIGINT) AS sector3_ms
FROM {scan_laps}
WHERE is_pit_out_lap IS NOT TRUE AND lap_number IS NOT NULL AND lap_sec IS NOT NULL
