SELECT results_count, results_count >= 100 AS results_requirement_met,
       laps_count, laps_count >= 100 AS laps_requirement_met,
       total_races, races_with_results, total_races > 0 AND races_with_results > 0 AS join_feasible
FROM (
    SELECT count(*) AS results_count, count(DISTINCT race_id) AS races_with_results,
           (SELECT count(*) FROM lap_times) AS laps_count,
           (SELECT count(*) FROM races) AS total_races
    FROM race_results
)
