SELECT raw_value, strftime({as_date: raw_value}, '%Y%m%d')::BIGINT AS date_key,
       count(*) AS value_count
FROM (SELECT e ->> 'date' AS raw_value FROM {current_records} WHERE endpoint = 'calendar')
WHERE raw_value IS NOT NULL
GROUP BY ALL
