WITH places AS (
    SELECT series_id, season, round, api_driver_id, min(pos) AS pos
    FROM {keyed_results} GROUP BY ALL
)
SELECT * EXCLUDE (pos),
       (row_number() OVER (PARTITION BY series_id ORDER BY season, round, pos) + 24) // 25
           AS run_number
FROM {load_results} JOIN places USING (series_id, season, round, api_driver_id)
QUALIFY run_number <= 3
