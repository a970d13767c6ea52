-- The drivers after the merge. New ids are open, so they are null here.
SELECT series_id, api_driver_id, driver_id, code, forename, surname, name AS nationality,
       false AS is_new
FROM drivers LEFT JOIN lookup_names ON name_id = nationality_id
UNION ALL
SELECT series_id, api_driver_id, NULL, driver_code, forename, surname, driver_nationality, true
FROM {keyed_results} ANTI JOIN drivers USING (series_id, api_driver_id)
QUALIFY row_number() OVER (PARTITION BY series_id, api_driver_id ORDER BY season, round, pos) = 1
