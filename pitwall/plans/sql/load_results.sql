SELECT series_id, season, round, api_driver_id, api_constructor_id, grid, position, points, status
FROM {keyed_results} JOIN {pending_rounds} USING (series_id, season, round)
ANTI JOIN (
    SELECT r.series_id, season, round, api_driver_id
    FROM race_results JOIN races r USING (race_id) JOIN drivers USING (driver_id)
) USING (series_id, season, round, api_driver_id)
WHERE source = 'results'
QUALIFY row_number() OVER (PARTITION BY series_id, season, round, api_driver_id ORDER BY pos) = 1
