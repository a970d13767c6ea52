-- The circuits after the merge. New ids are open, so they are null here.
WITH candidates AS (
    SELECT circuit_name, latitude AS lat, longitude AS long, lat + long IS NOT NULL AS complete,
           row_number() OVER (ORDER BY season, round, series_id, response_id, pos) AS place
    FROM {scan_race_calendar}
    WHERE season IS NOT NULL AND round IS NOT NULL
    UNION ALL
    SELECT circuit_short_name, NULL, NULL, false, NULL FROM {meeting_rounds}
), chosen AS (
    SELECT * FROM candidates
    WHERE circuit_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuit_name ORDER BY if(complete, -place, place) NULLS LAST
    ) = 1
)
SELECT circuit_name, circuit_id,
       if(complete OR circuit_id IS NULL, lat, c.latitude) AS latitude,
       if(complete OR circuit_id IS NULL, long, c.longitude) AS longitude,
       CASE WHEN circuit_id IS NULL THEN 'inserted'
            WHEN complete AND (lat IS DISTINCT FROM c.latitude OR long IS DISTINCT FROM c.longitude)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM circuits c FULL JOIN chosen USING (circuit_name)
