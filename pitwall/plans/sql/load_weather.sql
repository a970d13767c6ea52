SELECT race_id, obs_time, temperature_c, wind_speed, precipitation_mm, 'weather' AS source
FROM {weather_targets} JOIN {scan_hourly_weather} USING (latitude, longitude, start_date, end_date)
ANTI JOIN race_weather USING (race_id, obs_time)
WHERE skip_reason IS NULL AND obs_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, obs_time ORDER BY pos) = 1
