WITH passed AS (
    SELECT race_id, series_id, season, round
    FROM races JOIN {load_progress} USING (series_id)
    SEMI JOIN {scan_race_results} USING (series_id, season, round)
    WHERE source = 'results'
      AND [season, round] <= [coalesce(last_season, 0), coalesce(last_round, 0)]
), feed AS (
    SELECT * FROM passed JOIN {keyed_results} USING (series_id, season, round)
    QUALIFY row_number() OVER (PARTITION BY race_id, api_driver_id ORDER BY pos) = 1
), kept AS (
    SELECT result_id, race_id, api_driver_id, grid, position, points, name AS status
    FROM passed JOIN race_results USING (race_id) JOIN drivers USING (driver_id)
    LEFT JOIN lookup_names ON name_id = status_id
)
SELECT race_id, api_driver_id,
       CASE WHEN result_id IS NULL THEN 'missing' WHEN pos IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS finding,
       k.position AS stored_position, f.position AS feed_position,
       k.points AS stored_points, f.points AS feed_points
FROM feed f FULL JOIN kept k USING (race_id, api_driver_id)
WHERE finding <> 'changed' OR f.grid IS DISTINCT FROM k.grid
    OR f.position IS DISTINCT FROM k.position
   OR f.points IS DISTINCT FROM k.points OR f.status IS DISTINCT FROM k.status
