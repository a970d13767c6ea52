SELECT series_id, season, round, api_driver_id,
       if(bool_and(added), 'inserted', 'updated') AS action,
       count(*) FILTER (added) AS added_laps, count(*) AS lap_count,
       avg(lap_time_ms) AS avg_lap_time_ms,
       min(lap_time_ms) AS fastest_lap_ms, max(lap_time_ms) AS slowest_lap_ms
FROM (
    SELECT series_id, season, round, api_driver_id, lap_time_ms, false AS added
    FROM lap_times JOIN {placed_sessions} USING (session_id)
    JOIN drivers USING (driver_id, series_id)
    UNION ALL
    SELECT series_id, season, round, api_driver_id, lap_time_ms, true FROM {load_laps}
)
WHERE lap_time_ms IS NOT NULL
GROUP BY ALL
HAVING bool_or(added)
