WITH paces AS (
    SELECT race_id, driver_id, min(lap_time_ms) FILTER (name = 'Q') AS best_qualifying_ms,
           median(lap_time_ms) FILTER (name = 'R') AS median_race_ms
    FROM {first_copies} JOIN race_sessions USING (session_id)
    JOIN lookup_names ON name_id = session_type_id
    WHERE lap_time_ms IS NOT NULL AND name IN ('Q', 'R')
    GROUP BY ALL
)
SELECT paces.*,
       if(best_qualifying_ms IS NULL, NULL,
          rank() OVER (PARTITION BY race_id ORDER BY best_qualifying_ms)) AS qualifying_rank,
       if(median_race_ms IS NULL, NULL,
          rank() OVER (PARTITION BY race_id ORDER BY median_race_ms)) AS race_pace_rank,
       grid, position
FROM paces LEFT JOIN race_results USING (race_id, driver_id)
