-- The results, laps and hours that a refresh adds, each with its round and its `feed`. The later
-- loads are stated over stand-ins for the tables that the earlier ones changed.
WITH circuits_after AS MATERIALIZED {refreshed_circuits},
races_after AS MATERIALIZED {refreshed_races},
drivers_after AS MATERIALIZED (FROM drivers UNION ALL BY NAME FROM {added_result_drivers})
SELECT *, 'results' AS feed FROM {load_results}
UNION ALL BY NAME
SELECT *, 'timing' AS feed FROM (WITH drivers AS (FROM drivers_after) FROM {load_laps})
UNION ALL BY NAME
SELECT *, 'weather' AS feed
FROM (WITH races AS (FROM races_after), circuits AS (FROM circuits_after) FROM {load_weather})
JOIN races_after USING (race_id)
