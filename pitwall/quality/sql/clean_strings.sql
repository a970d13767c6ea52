SELECT field, raw_value, {stripped: raw_value} AS clean_value, count(*) AS value_count
FROM (
    SELECT unnest(['driverId', 'givenName', 'familyName', 'name', 'status']) AS field,
           unnest(e ->> ['$.Driver.driverId', '$.Driver.givenName', '$.Driver.familyName',
                         '$.Constructor.name', '$.status']) AS raw_value
    FROM {current_records}
    WHERE endpoint = 'results'
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
