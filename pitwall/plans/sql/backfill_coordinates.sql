WITH offers AS (
    SELECT circuit_id, latitude AS lat, longitude AS long
    FROM races JOIN {pending_rounds} USING (series_id, season, round)
    JOIN {scan_circuit_coordinates} USING (series_id, season, round)
    WHERE source = 'weather'
    QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY season, round, series_id) = 1
)
SELECT *, 'complete' AS action FROM circuits WHERE latitude + longitude IS NOT NULL
UNION ALL
SELECT circuit_id, circuit_name, coalesce(lat, latitude), coalesce(long, longitude),
       if(lat IS NULL, 'missing', 'filled')
FROM circuits LEFT JOIN offers USING (circuit_id)
WHERE latitude + longitude IS NULL
