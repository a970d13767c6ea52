SELECT response_id, pos, series_id, session_key, (e ->> 'track_temperature')::DOUBLE AS track_temp,
       (e ->> 'humidity')::DOUBLE AS humidity, (e ->> 'wind_speed')::DOUBLE AS wind_speed
FROM {current_records}
WHERE endpoint = 'track_weather'
