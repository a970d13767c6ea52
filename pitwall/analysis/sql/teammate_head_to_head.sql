SELECT constructor_id, season, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races_together,
       count(*) FILTER (a.position < b.position) AS a_finished_ahead,
       count(*) FILTER (a.position > b.position) AS b_finished_ahead,
       count(*) FILTER (a.grid > 0 AND b.grid > 0 AND a.grid < b.grid) AS a_started_ahead,
       count(*) FILTER (a.grid > 0 AND b.grid > 0 AND a.grid > b.grid) AS b_started_ahead,
       coalesce(sum(a.points), 0) AS a_points, coalesce(sum(b.points), 0) AS b_points
FROM race_results a JOIN race_results b USING (race_id, constructor_id) JOIN races USING (race_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
