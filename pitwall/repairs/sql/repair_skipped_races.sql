WITH broken AS (
    SELECT *, start_date IS NULL AS undated, latitude + longitude IS NULL AS unplaced
    FROM races JOIN {weekend_windows} USING (race_id) LEFT JOIN circuits USING (circuit_id)
    WHERE undated OR unplaced
), entries AS (
    SELECT race_id, undated, unplaced, c.*
    FROM broken JOIN {scan_race_calendar} c USING (series_id, season, round)
), dates AS (
    SELECT race_id, race_date FROM entries WHERE undated AND race_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY response_id, pos) = 1
), places AS (
    SELECT * FROM entries
    WHERE unplaced AND circuit_name IS NOT NULL AND latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY response_id, pos) = 1
), circuits_after AS (
    SELECT circuit_name, latitude, longitude
    FROM (FROM places UNION ALL BY NAME FROM circuits)
    QUALIFY row_number() OVER (
        PARTITION BY circuit_name ORDER BY season DESC NULLS LAST, round DESC, series_id DESC
    ) = 1
), races_after AS (
    SELECT race_id, coalesce(d.race_date, b.race_date) AS race_date,
           coalesce(p.circuit_name, b.circuit_name) AS circuit_name
    FROM broken b LEFT JOIN dates d USING (race_id) LEFT JOIN places p USING (race_id)
), requests AS (
    SELECT *
    FROM races_after LEFT JOIN circuits_after USING (circuit_name)
    JOIN (WITH races AS (FROM races_after) FROM {weekend_windows}) USING (race_id)
), hours AS (
    SELECT race_id, count(DISTINCT obs_time) AS new_hours
    FROM requests JOIN {scan_hourly_weather} USING (latitude, longitude, start_date, end_date)
    ANTI JOIN race_weather USING (race_id, obs_time)
    GROUP BY race_id
)
SELECT race_id, race_date, circuit_name, latitude, longitude, coalesce(new_hours, 0) AS new_hours,
       CASE WHEN start_date IS NULL OR latitude + longitude IS NULL THEN 'unrepaired'
            WHEN response_id IS NULL THEN 'no_response' ELSE 'loaded' END AS outcome
FROM requests LEFT JOIN hours USING (race_id)
LEFT JOIN (FROM {weather_outcomes} WHERE outcome = 'current')
USING (latitude, longitude, start_date, end_date)
