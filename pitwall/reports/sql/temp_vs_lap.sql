-- Every hour is paired with every lap of its race.
SELECT series_id, race_id, season, round, name AS race_name,
       avg(temperature_c) AS avg_temperature_c, avg(lap_time_ms) AS avg_lap_time_ms,
       count(DISTINCT weather_id) AS weather_obs_count, count(*) AS lap_count,
       avg(lap_time_ms) / 1000 AS avg_lap_time_sec
FROM lap_times JOIN {placed_sessions} USING (session_id) JOIN race_weather USING (race_id)
LEFT JOIN lookup_names ON name_id = race_name_id
WHERE session_type IN ('R', 'Q') AND lap_time_ms IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY ALL
