SELECT compound_id, name AS compound, avg(lap_time_ms) AS avg_lap_time_ms,
       min(lap_time_ms) AS fastest_lap_ms, max(lap_time_ms) AS slowest_lap_ms,
       count(*) AS lap_count, count(DISTINCT driver_id) AS driver_count,
       avg(lap_time_ms) / 1000 AS avg_lap_time_sec,
       min(lap_time_ms) / 1000 AS fastest_lap_sec, max(lap_time_ms) / 1000 AS slowest_lap_sec
FROM lap_times JOIN lookup_names ON name_id = compound_id
WHERE lap_time_ms IS NOT NULL
GROUP BY ALL
