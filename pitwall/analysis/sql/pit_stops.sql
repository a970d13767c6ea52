WITH replay AS MATERIALIZED (
    SELECT o.*, [series_id, session_key, driver_number] AS car,
           lap_number > 1 AND is_pit_out_lap IS TRUE AS is_stop
    FROM {race_running_order} o
    JOIN {race_laps} USING (series_id, session_key, driver_number, lap_number)
), tyres AS (
    SELECT car, lap_number, first(compound ORDER BY pos) AS compound
    FROM replay JOIN {scan_stints} USING (series_id, session_key, driver_number)
    WHERE is_stop AND lap_number BETWEEN lap_start AND lap_end
    GROUP BY ALL
), tyres_before AS (
    SELECT car, lap_number, first(compound ORDER BY pos) AS compound
    FROM replay JOIN {scan_stints} USING (series_id, session_key, driver_number)
    WHERE is_stop AND lap_number - 1 BETWEEN lap_start AND lap_end
    GROUP BY ALL
), normal AS (
    SELECT car, quantile_disc(lap_time_ms, 0.5) AS normal_lap_ms
    FROM replay
    ANTI JOIN (SELECT car, lap_number - 1 AS lap_number FROM replay WHERE is_stop)
    USING (car, lap_number)
    WHERE lap_number > 1 AND NOT is_stop
    GROUP BY car
)
SELECT s.series_id, s.session_key, s.driver_number, s.lap_number, s.api_driver_id,
       row_number() OVER (PARTITION BY s.car ORDER BY s.lap_number) AS stop_number,
       tyres_before.compound AS compound_before, tyres.compound AS compound_after, normal_lap_ms,
       in_lap.lap_time_ms + s.lap_time_ms - 2 * normal_lap_ms AS time_lost_ms,
       s.position - earlier.position AS places_lost
FROM replay s LEFT JOIN normal USING (car)
LEFT JOIN tyres USING (car, lap_number) LEFT JOIN tyres_before USING (car, lap_number)
LEFT JOIN replay in_lap ON in_lap.car = s.car AND in_lap.lap_number = s.lap_number - 1
LEFT JOIN replay earlier ON earlier.car = s.car AND earlier.lap_number = s.lap_number - 2
WHERE s.is_stop
