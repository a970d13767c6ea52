SELECT session_id, driver_id, count(*) AS lap_count, avg(lap_time_ms) AS avg_lap_time_ms,
       min(lap_time_ms) AS best_lap_ms, max(lap_number) AS latest_lap_number,
       first(lap_time_ms ORDER BY lap_number DESC, lap_id) FILTER (lap_number IS NOT NULL)
           AS latest_lap_ms,
       rank() OVER (PARTITION BY session_id ORDER BY min(lap_time_ms)) AS board_rank
FROM lap_times
WHERE lap_time_ms IS NOT NULL
GROUP BY session_id, driver_id
