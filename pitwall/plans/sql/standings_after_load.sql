WITH results AS (
    SELECT series_id, api_driver_id, race_id::VARCHAR AS race, position, points
    FROM race_results JOIN drivers USING (driver_id)
    UNION ALL
    SELECT series_id, api_driver_id, season || '/' || round, position, points FROM {load_results}
), codes AS (
    SELECT series_id, api_driver_id, code, driver_id FROM drivers
    UNION ALL
    SELECT series_id, api_driver_id, code, NULL FROM {added_result_drivers}
), earlier AS (
    SELECT driver_id, total_points AS points_before,
           rank() OVER (PARTITION BY series_id ORDER BY coalesce(total_points, 0) DESC)
               AS rank_before
    FROM {driver_statistics}
)
SELECT series_id, api_driver_id, code AS driver_code, count(DISTINCT race) AS races_entered,
       sum(points) AS total_points, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position <= 3) AS podiums,
       rank() OVER (PARTITION BY series_id ORDER BY coalesce(sum(points), 0) DESC) AS rank_after,
       points_before, rank_before
FROM results JOIN codes USING (series_id, api_driver_id) LEFT JOIN earlier USING (driver_id)
WHERE position IS NOT NULL
GROUP BY series_id, api_driver_id, code, points_before, rank_before
