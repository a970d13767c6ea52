WITH laps AS (SELECT race_id, driver_id FROM lap_times JOIN race_sessions USING (session_id))
SELECT race_id,
       (SELECT count(*) FROM race_results WHERE race_id = r.race_id) AS result_count,
       (SELECT count(*) FROM race_sessions WHERE race_id = r.race_id) AS session_count,
       (SELECT count(*) FROM laps WHERE race_id = r.race_id) AS lap_count,
       (SELECT count(*) FROM race_weather WHERE race_id = r.race_id) AS weather_hours,
       (SELECT count(*) FROM race_weather
        WHERE race_id = r.race_id AND starts_with(obs_time, race_day)) AS race_day_hours,
       (SELECT count(*) FROM race_results ANTI JOIN laps USING (race_id, driver_id)
        WHERE race_id = r.race_id) AS drivers_without_laps,
       (SELECT count(DISTINCT driver_id) FROM laps ANTI JOIN race_results USING (race_id, driver_id)
        WHERE race_id = r.race_id) AS drivers_without_result
FROM {weekend_windows} r
