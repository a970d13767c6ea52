SELECT response_id, pos, series_id, season, round,
       {stripped: e ->> '$.Driver.driverId'} AS api_driver_id,
       {stripped: e ->> '$.Driver.code'} AS driver_code,
       {stripped: e ->> '$.Driver.givenName'} AS forename,
       {stripped: e ->> '$.Driver.familyName'} AS surname,
       {stripped: e ->> '$.Driver.nationality'} AS driver_nationality,
       {stripped: e ->> '$.Constructor.constructorId'} AS api_constructor_id,
       {stripped: e ->> '$.Constructor.name'} AS constructor_name,
       {stripped: e ->> '$.Constructor.nationality'} AS constructor_nationality,
       {as_integer: e ->> 'grid'} AS grid,
       {as_integer: e ->> 'position'} AS position,
       {as_number: e ->> 'points'} AS points,
       {stripped: e ->> 'status'} AS status
FROM {current_records}
WHERE endpoint = 'results'
