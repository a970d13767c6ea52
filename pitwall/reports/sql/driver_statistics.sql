SELECT series_id, driver_id, code AS driver_code, forename, surname, name AS nationality,
       count(DISTINCT race_id) AS races_entered, sum(points) AS total_points,
       avg(position) AS avg_finish_position, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position <= 3) AS podiums,
       count(*) FILTER (position <= 10) AS points_finishes
FROM race_results JOIN drivers USING (driver_id) LEFT JOIN lookup_names ON name_id = nationality_id
WHERE position IS NOT NULL
GROUP BY ALL
