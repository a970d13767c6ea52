-- The teams after the merge. New ids are open, so they are null here.
SELECT series_id, api_constructor_id, constructor_id, c.name, n.name AS nationality, false AS is_new
FROM constructors c LEFT JOIN lookup_names n ON name_id = nationality_id
UNION ALL
SELECT series_id, api_constructor_id, NULL, constructor_name, constructor_nationality, true
FROM {keyed_results} ANTI JOIN constructors USING (series_id, api_constructor_id)
QUALIFY row_number() OVER (
    PARTITION BY series_id, api_constructor_id ORDER BY season, round, pos
) = 1
