SELECT response_id, l.series_id, l.session_key, count(pos) AS sample_count,
       avg(track_temp) AS track_temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
FROM {current_lists} l LEFT JOIN {scan_track_weather} USING (response_id)
WHERE endpoint = 'track_weather'
GROUP BY ALL
