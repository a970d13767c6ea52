-- The results that name their race, driver and team.
SELECT * FROM {scan_race_results}
WHERE season IS NOT NULL AND round IS NOT NULL
  AND api_driver_id IS NOT NULL AND api_constructor_id IS NOT NULL
