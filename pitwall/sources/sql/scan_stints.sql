SELECT response_id, pos, series_id, session_key, (e ->> 'driver_number')::BIGINT AS driver_number,
       (e ->> 'lap_start')::BIGINT AS lap_start, (e ->> 'lap_end')::BIGINT AS lap_end,
       upper({stripped: e ->> 'compound'}) AS compound,
       CASE WHEN json_type(e, 'tyre_age_at_start') IS NULL THEN 0
            WHEN json_type(e, 'tyre_age_at_start') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (e ->> 'tyre_age_at_start')::DOUBLE END AS tyre_age
FROM {current_records}
WHERE endpoint = 'stints'
