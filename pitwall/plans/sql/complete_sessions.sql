-- The sessions whose roster, laps and stints have all been answered.
SELECT series_id, session_key
FROM {current_lists}
WHERE endpoint IN ('drivers', 'laps', 'stints')
GROUP BY ALL
HAVING count(DISTINCT endpoint) = 3
