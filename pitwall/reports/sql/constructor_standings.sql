SELECT c.series_id, constructor_id, c.name AS constructor, n.name AS nationality,
       count(DISTINCT race_id) AS races, sum(points) AS total_points,
       count(*) FILTER (position = 1) AS wins, count(*) FILTER (position <= 3) AS podiums
FROM race_results JOIN constructors c USING (constructor_id) JOIN races USING (race_id)
LEFT JOIN lookup_names n ON name_id = nationality_id
WHERE position IS NOT NULL
GROUP BY ALL
