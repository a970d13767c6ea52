SELECT series_id, session_key, driver_number,
       coalesce(laps, []) AS laps, coalesce(stints, []) AS stints
FROM (
    SELECT series_id, session_key, driver_number,
           list(struct_pack(lap_number, lap_sec) ORDER BY pos) AS laps
    FROM {scan_laps} GROUP BY ALL
) FULL JOIN (
    SELECT series_id, session_key, driver_number,
           list(struct_pack(lap_start, lap_end, compound) ORDER BY pos) AS stints
    FROM {scan_stints} GROUP BY ALL
) USING (series_id, session_key, driver_number)
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
