SELECT field, raw_value, {as_number: raw_value} AS as_double, {as_integer: raw_value} AS as_integer,
       count(*) AS value_count
FROM (
    SELECT unnest(['grid', 'position', 'points']) AS field,
           unnest(e ->> ['$.grid', '$.position', '$.points']) AS raw_value
    FROM {current_records}
    WHERE endpoint = 'results'
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
