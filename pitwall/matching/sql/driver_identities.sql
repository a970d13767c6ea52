WITH RECURSIVE links AS (
    SELECT a.driver_id AS here, b.driver_id AS there
    FROM drivers a JOIN drivers b
      ON (a.api_driver_id = b.api_driver_id AND NOT starts_with(a.api_driver_id, 'timing_'))
      OR (a.series_id = b.series_id AND a.code = b.code AND lower(a.surname) = lower(b.surname))
), reach(driver_id, reached) AS (
    SELECT driver_id, driver_id FROM drivers
    UNION
    SELECT driver_id, there FROM reach JOIN links ON here = reached
)
SELECT r.driver_id, min(reached) AS identity_id, count(*) AS member_count,
       count(DISTINCT series_id) AS series_count
FROM reach r JOIN drivers d ON d.driver_id = r.reached
GROUP BY ALL
