SELECT response_id, pos, series_id, session_key, (e ->> 'driver_number')::BIGINT AS driver_number,
       {stripped: e ->> 'name_acronym'} AS driver_code,
       {stripped: e ->> 'first_name'} AS forename,
       {stripped: e ->> 'last_name'} AS surname,
       {stripped: e ->> 'country_code'} AS country_code
FROM {current_records}
WHERE endpoint = 'drivers'
