-- The circuits as a refresh's weather load finds them. New ids lie far above the stored ones.
WITH chosen AS (
    SELECT circuit_name, place, latitude AS lat, longitude AS long,
           lat + long IS NOT NULL AS complete
    FROM {pending_races}
    WHERE circuit_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuit_name ORDER BY if(complete, -place, place)) = 1
)
SELECT coalesce(circuit_id, (SELECT coalesce(max(circuit_id), 0) FROM circuits) + 1000000 + place)
           AS circuit_id,
       circuit_name,
       if(complete OR c.circuit_id IS NULL, lat, latitude) AS latitude,
       if(complete OR c.circuit_id IS NULL, long, longitude) AS longitude
FROM circuits c FULL JOIN chosen USING (circuit_name)
