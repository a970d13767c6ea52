-- The first copy of each lap, with all its columns.
SELECT *, count(*) OVER lap AS copies, count(DISTINCT lap_time_ms) OVER lap > 1 AS times_differ
FROM lap_times
WHERE lap_number IS NOT NULL
WINDOW lap AS (PARTITION BY session_id, driver_id, lap_number)
QUALIFY lap_id = min(lap_id) OVER lap
UNION ALL
SELECT *, 1, false FROM lap_times WHERE lap_number IS NULL
