SELECT response_id, pos, series_id, session_key, (e ->> 'driver_number')::BIGINT AS driver_number,
       {as_integer: e ->> 'lap_number'} AS lap_number,
       {as_number: e ->> 'lap_duration'} AS lap_sec,
       {as_number: e ->> 'duration_sector_1'} AS sector1_sec,
       {as_number: e ->> 'duration_sector_2'} AS sector2_sec,
       {as_number: e ->> 'duration_sector_3'} AS sector3_sec,
       (e ->> 'is_pit_out_lap')::BOOLEAN AS is_pit_out_lap
FROM {current_records}
WHERE endpoint = 'laps'
