SELECT response_id, series_id, season, round,
       {as_number: e ->> '$.Circuit.Location.lat'} AS latitude,
       {as_number: e ->> '$.Circuit.Location.long'} AS longitude
FROM {current_records}
WHERE endpoint = 'race' AND pos = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
