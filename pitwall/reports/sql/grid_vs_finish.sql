SELECT r.series_id, driver_id, season, round, race_name.name AS race_name, code AS driver_code,
       forename, surname, c.name AS constructor, grid, position,
       grid - position AS positions_gained, points, status.name AS status
FROM race_results JOIN races r USING (race_id) JOIN drivers USING (driver_id)
JOIN constructors c USING (constructor_id)
LEFT JOIN lookup_names race_name ON race_name.name_id = race_name_id
LEFT JOIN lookup_names status ON status.name_id = status_id
WHERE grid > 0 AND position IS NOT NULL
