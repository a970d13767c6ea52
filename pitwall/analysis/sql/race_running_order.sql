WITH laps AS MATERIALIZED {race_laps},
timed AS (
    SELECT series_id, session_key, driver_number, l.lap_number, l.lap_time_ms,
           if(count(*) = l.lap_number, try_cast(sum(earlier.lap_time_ms) AS BIGINT), NULL)
               AS elapsed_ms
    FROM laps l JOIN laps earlier USING (series_id, session_key, driver_number)
    WHERE earlier.lap_number <= l.lap_number
    GROUP BY series_id, session_key, driver_number, l.lap_number, l.lap_time_ms
), placed AS (
    SELECT t.*, count(ahead.elapsed_ms) + 1 AS place,
           min(ahead.elapsed_ms) AS leader_ms, max(ahead.elapsed_ms) AS ahead_ms
    FROM timed t LEFT JOIN timed ahead
      ON ahead.series_id = t.series_id AND ahead.session_key = t.session_key
     AND ahead.lap_number = t.lap_number AND ahead.elapsed_ms < t.elapsed_ms
    GROUP BY ALL
)
SELECT series_id, session_key, driver_number, lap_number, api_driver_id, lap_time_ms, elapsed_ms,
       if(elapsed_ms IS NULL, NULL, place) AS position,
       elapsed_ms - coalesce(leader_ms, elapsed_ms) AS gap_to_leader_ms,
       elapsed_ms - ahead_ms AS gap_ahead_ms, place_before - position AS places_gained
FROM placed LEFT JOIN {resolve_drivers} USING (series_id, session_key, driver_number)
LEFT JOIN (
    SELECT series_id, session_key, driver_number, lap_number + 1 AS lap_number,
           place AS place_before
    FROM placed
) USING (series_id, session_key, driver_number, lap_number)
