SELECT series_id, season, round, session_type, count(*) AS lap_count,
       count(DISTINCT driver) AS driver_count, sum(lap_time_ms)::BIGINT AS total_ms
FROM (
    SELECT series_id, season, round, session_type, driver_id::VARCHAR AS driver, lap_time_ms
    FROM lap_times JOIN {placed_sessions} USING (session_id)
    UNION ALL
    SELECT series_id, season, round, session_type,
           coalesce(driver_id::VARCHAR, 'new ' || api_driver_id), lap_time_ms
    FROM {load_laps} LEFT JOIN drivers USING (series_id, api_driver_id)
)
GROUP BY ALL
