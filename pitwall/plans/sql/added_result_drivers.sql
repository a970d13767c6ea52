-- The drivers that the results load adds, with ids that rise as the load's do.
SELECT (SELECT coalesce(max(driver_id), 0) FROM drivers)
           + row_number() OVER (ORDER BY season, round, pos) AS driver_id,
       series_id, api_driver_id, driver_code AS code
FROM {keyed_results} JOIN {pending_rounds} USING (series_id, season, round)
ANTI JOIN drivers USING (series_id, api_driver_id)
WHERE source = 'results'
QUALIFY row_number() OVER (PARTITION BY series_id, api_driver_id ORDER BY season, round, pos) = 1
