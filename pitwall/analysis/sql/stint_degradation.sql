WITH marked AS (
    SELECT *, (lag(lap_number) OVER car = lap_number - 1
           AND lag(compound_id) OVER car = compound_id)
                  IS NOT TRUE AS starts_stint
    FROM {first_copies}
    WHERE lap_number IS NOT NULL AND compound_id IS NOT NULL
    WINDOW car AS (PARTITION BY session_id, driver_id ORDER BY lap_number)
)
SELECT session_id, driver_id, first_lap, max(lap_number) AS last_lap, compound_id,
       count(lap_time_ms) AS timed_laps, avg(lap_time_ms) AS avg_lap_time_ms,
       if(count(lap_time_ms) > 1, regr_slope(lap_time_ms, lap_number), NULL) AS ms_per_lap
FROM (
    SELECT *, max(lap_number) FILTER (starts_stint) OVER (
               PARTITION BY session_id, driver_id ORDER BY lap_number
           ) AS first_lap
    FROM marked
)
GROUP BY ALL
