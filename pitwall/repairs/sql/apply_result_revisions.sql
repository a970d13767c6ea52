WITH feed AS (
    SELECT * FROM {keyed_results} JOIN races USING (series_id, season, round)
    QUALIFY row_number() OVER (PARTITION BY race_id, api_driver_id ORDER BY pos) = 1
), stored AS (
    SELECT race_id, api_driver_id, api_constructor_id, grid, position, points, n.name AS status
    FROM race_results JOIN drivers USING (driver_id) LEFT JOIN constructors USING (constructor_id)
    LEFT JOIN lookup_names n ON name_id = status_id
), findings AS (
    SELECT *, finding = 'withdrawn' AND race_id NOT IN (
        SELECT race_id FROM {scan_race_results} JOIN races USING (series_id, season, round)
        WHERE api_driver_id IS NULL OR api_constructor_id IS NULL
    ) AS removed
    FROM {reconcile_results}
)
SELECT race_id, api_driver_id,
       CASE WHEN finding = 'missing' THEN 'inserted'
            WHEN coalesce(f.grid, s.grid) IS DISTINCT FROM s.grid
              OR coalesce(f.position, s.position) IS DISTINCT FROM s.position
              OR coalesce(f.points, s.points) IS DISTINCT FROM s.points
              OR coalesce(f.status, s.status) IS DISTINCT FROM s.status THEN 'updated'
            ELSE 'kept' END AS action,
       if(finding = 'missing', f.api_constructor_id, s.api_constructor_id) AS api_constructor_id,
       coalesce(f.grid, s.grid) AS grid, coalesce(f.position, s.position) AS position,
       coalesce(f.points, s.points) AS points, coalesce(f.status, s.status) AS status,
       stored_position AS old_position, stored_points AS old_points
FROM findings LEFT JOIN feed f USING (race_id, api_driver_id)
LEFT JOIN stored s USING (race_id, api_driver_id)
WHERE NOT removed
UNION ALL BY NAME
SELECT race_id, api_driver_id, 'removed' AS action,
       stored_position AS old_position, stored_points AS old_points
FROM findings
WHERE removed
