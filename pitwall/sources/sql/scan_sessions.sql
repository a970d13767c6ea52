SELECT *,
       CASE session_name WHEN 'Race' THEN 'R' WHEN 'Qualifying' THEN 'Q'
            ELSE upper(left(session_name, 3)) END AS session_type,
       coalesce(session_name IN ('Race', 'Qualifying'), false) AND session_key IS NOT NULL AS wanted
FROM (
    SELECT response_id, pos, series_id, meeting_key,
           (e ->> 'session_key')::BIGINT AS session_key, e ->> 'session_name' AS session_name
    FROM {current_records}
    WHERE endpoint = 'sessions'
)
