WITH rain AS (
    SELECT race_id, bool_or(precipitation_mm >= 0.5) AS is_wet
    FROM race_weather JOIN {weekend_windows} USING (race_id)
    WHERE starts_with(obs_time, race_day) AND precipitation_mm IS NOT NULL
    GROUP BY ALL
)
SELECT circuit_id, is_wet, count(DISTINCT race_id) AS race_count, count(*) AS lap_count,
       avg(lap_time_ms) AS avg_lap_time_ms,
       count(*) FILTER (name IN ('INTERMEDIATE', 'WET')) AS rain_tyre_laps
FROM lap_times JOIN {placed_sessions} USING (session_id) JOIN rain USING (race_id)
LEFT JOIN lookup_names ON name_id = compound_id
WHERE session_type = 'R' AND lap_time_ms IS NOT NULL AND circuit_id IS NOT NULL
GROUP BY ALL
