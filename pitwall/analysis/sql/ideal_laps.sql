SELECT session_id, driver_id, d.best AS best_lap_ms, d.ideal AS ideal_lap_ms,
       d.best - d.ideal AS time_left_ms, s.ideal AS session_ideal_ms,
       d.best - s.best AS gap_to_best_ms
FROM (
    SELECT session_id, driver_id, min(lap_time_ms) AS best,
           min(sector1_ms) + min(sector2_ms) + min(sector3_ms) AS ideal
    FROM lap_times GROUP BY ALL
) d JOIN (
    SELECT session_id, min(lap_time_ms) AS best,
           min(sector1_ms) + min(sector2_ms) + min(sector3_ms) AS ideal
    FROM lap_times GROUP BY ALL
) s USING (session_id)
