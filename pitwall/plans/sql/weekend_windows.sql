SELECT race_id, race_day, (try_cast(race_day AS DATE) - 3)::VARCHAR AS start_date,
       (try_cast(race_day AS DATE) + 1)::VARCHAR AS end_date
FROM (
    SELECT race_id, race_date::VARCHAR AS digits,
           if(len(digits) = 8, concat_ws('-', digits[1:4], digits[5:6], digits[7:8]), NULL)
               AS race_day
    FROM races
)
