WITH RECURSIVE links AS (
    SELECT a.circuit_id AS here, b.circuit_id AS there
    FROM circuits a JOIN circuits b
      ON pow(sin(radians(a.latitude - b.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2) <= pow(sin(1 / 6371 / 2), 2)
      OR (a.latitude + a.longitude IS NULL AND starts_with(b.circuit_name, a.circuit_name || ' '))
      OR (b.latitude + b.longitude IS NULL AND starts_with(a.circuit_name, b.circuit_name || ' '))
), reach(circuit_id, reached) AS (
    SELECT circuit_id, circuit_id FROM circuits
    UNION
    SELECT circuit_id, there FROM reach JOIN links ON here = reached
)
SELECT r.circuit_id, min(reached) AS site_id, count(*) AS member_count,
       arg_min(latitude, reached) FILTER (latitude + longitude IS NOT NULL) AS site_latitude,
       arg_min(longitude, reached) FILTER (latitude + longitude IS NOT NULL) AS site_longitude
FROM reach r JOIN circuits c ON c.circuit_id = r.reached
GROUP BY ALL
