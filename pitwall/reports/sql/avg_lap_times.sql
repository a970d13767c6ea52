SELECT s.series_id, driver_id, season, round, name AS race_name, code AS driver_code,
       forename, surname, avg(lap_time_ms) AS avg_lap_time_ms, count(*) AS lap_count,
       min(lap_time_ms) AS fastest_lap_ms, max(lap_time_ms) AS slowest_lap_ms,
       avg(lap_time_ms) / 1000 AS avg_lap_time_sec,
       min(lap_time_ms) / 1000 AS fastest_lap_sec, max(lap_time_ms) / 1000 AS slowest_lap_sec
FROM lap_times JOIN {placed_sessions} s USING (session_id) JOIN drivers USING (driver_id)
LEFT JOIN lookup_names ON name_id = race_name_id
WHERE lap_time_ms IS NOT NULL
GROUP BY race_id, s.series_id, driver_id, season, round, name, code, forename, surname
