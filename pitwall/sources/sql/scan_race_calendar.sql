SELECT response_id, pos, series_id,
       {as_integer: e ->> 'season'} AS season,
       {as_integer: e ->> 'round'} AS round,
       {stripped: e ->> 'raceName'} AS race_name,
       strftime({as_date: e ->> 'date'}, '%Y%m%d')::BIGINT AS race_date,
       {stripped: e ->> '$.Circuit.circuitName'} AS circuit_name,
       {as_number: e ->> '$.Circuit.Location.lat'} AS latitude,
       {as_number: e ->> '$.Circuit.Location.long'} AS longitude
FROM {current_records}
WHERE endpoint = 'calendar'
