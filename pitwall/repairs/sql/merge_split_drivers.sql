WITH merges AS (
    SELECT f.driver_id, min(d.driver_id) AS merged_into
    FROM drivers f JOIN drivers d
      ON d.series_id = f.series_id AND d.code = f.code AND lower(d.surname) = lower(f.surname)
    WHERE starts_with(f.api_driver_id, 'timing_') AND NOT starts_with(d.api_driver_id, 'timing_')
      AND f.driver_id NOT IN (SELECT driver_id FROM race_results)
    GROUP BY f.driver_id
    HAVING count(*) = 1
), laps AS (
    SELECT coalesce(merged_into, driver_id) AS driver_id, merged_into, race_id
    FROM lap_times LEFT JOIN merges USING (driver_id) LEFT JOIN race_sessions USING (session_id)
)
SELECT driver_id,
       (SELECT count(*) FROM merges WHERE merged_into = d.driver_id) AS merged_drivers,
       (SELECT count(merged_into) FROM laps WHERE driver_id = d.driver_id) AS moved_laps,
       (SELECT count(*) FROM laps WHERE driver_id = d.driver_id) AS lap_count,
       (SELECT count(DISTINCT race_id) FROM laps JOIN race_results USING (race_id, driver_id)
        WHERE driver_id = d.driver_id) AS linked_races
FROM drivers d ANTI JOIN merges USING (driver_id)
