-- The races as a refresh's weather load finds them; the new ones have their name.
SELECT race_id, series_id, season, round, race_date, circuit_id FROM races
UNION ALL BY NAME
SELECT (SELECT coalesce(max(race_id), 0) FROM races) + 1000000 + place AS race_id,
       series_id, season, round, race_name, race_date, circuit_id
FROM {pending_races} ANTI JOIN races USING (series_id, season, round)
LEFT JOIN {refreshed_circuits} USING (circuit_name)
QUALIFY row_number() OVER (PARTITION BY series_id, season, round ORDER BY place) = 1
