SELECT series_id, season, round, session_type,
       count(*) FILTER (added) AS added_laps, count(*) AS lap_count,
       avg(lap_time_ms) AS avg_lap_time_ms,
       min(lap_time_ms) AS fastest_lap_ms, max(lap_time_ms) AS slowest_lap_ms
FROM (
    SELECT series_id, season, round, session_type, lap_time_ms, false AS added
    FROM lap_times JOIN {placed_sessions} USING (session_id)
    UNION ALL
    SELECT series_id, season, round, session_type, lap_time_ms, true FROM {load_laps}
)
GROUP BY ALL
