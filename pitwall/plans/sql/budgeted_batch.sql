SELECT series_id, source, season, round, count(*) AS waiting_rows,
       count(*) FILTER (run = 1) AS admitted_rows, min(run) AS first_run, max(run) AS last_run
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY series_id, source ORDER BY season, round) + 24) // 25
               AS run
    FROM (
        SELECT series_id, 'results' AS source, season, round FROM {load_results}
        UNION ALL SELECT series_id, 'timing', season, round FROM {load_laps}
        UNION ALL
        SELECT series_id, 'weather', season, round FROM {load_weather} JOIN races USING (race_id)
    )
)
GROUP BY ALL
