SELECT response_id, pos, series_id, season,
       row_number() OVER (
           PARTITION BY response_id ORDER BY coalesce(e ->> 'date_start', ''), pos
       ) AS place,
       (e ->> 'meeting_key')::BIGINT AS meeting_key, e ->> 'date_start' AS date_start,
       {stripped: e ->> 'meeting_name'} AS meeting_name,
       {stripped: e ->> 'circuit_short_name'} AS circuit_short_name
FROM {current_records}
WHERE endpoint = 'meetings'
