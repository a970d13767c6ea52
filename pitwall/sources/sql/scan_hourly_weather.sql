SELECT response_id, pos, latitude, longitude, start_date, end_date,
       {stripped: hour} AS obs_time, {as_number: temperature} AS temperature_c,
       {as_number: wind} AS wind_speed, {as_number: rain} AS precipitation_mm
FROM (
    SELECT * EXCLUDE (doc), unnest(range(len(doc ->> '$.hourly.time[*]'))) AS pos,
           unnest(doc ->> '$.hourly.time[*]') AS hour,
           unnest(doc ->> '$.hourly.temperature_2m[*]') AS temperature,
           unnest(doc ->> '$.hourly.windspeed_10m[*]') AS wind,
           unnest(doc ->> '$.hourly.precipitation[*]') AS rain
    FROM (
        SELECT * EXCLUDE (body), if(outcome = 'current', body, NULL) AS doc FROM {weather_outcomes}
    )
)
WHERE pos IS NOT NULL
