WITH bests AS (
    SELECT session_id, driver_id, compound_id, fresh_tyre, min(lap_time_ms) AS best
    FROM lap_times WHERE lap_time_ms IS NOT NULL GROUP BY ALL
)
SELECT compound_id, name AS compound, count(*) AS comparisons,
       count(*) FILTER (used.best > fresh.best) AS fresh_faster,
       median(used.best - fresh.best) AS median_gain_ms
FROM bests used JOIN bests fresh USING (session_id, driver_id, compound_id)
JOIN lookup_names ON name_id = compound_id
WHERE used.fresh_tyre = 0 AND fresh.fresh_tyre = 1
GROUP BY ALL
