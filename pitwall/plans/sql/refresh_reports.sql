WITH facts(series_id, kind, added) AS (
    SELECT series_id, 'race', false FROM {refreshed_races}
    UNION ALL SELECT series_id, 'results', false FROM race_results JOIN races USING (race_id)
    UNION ALL SELECT series_id, 'weather', false FROM race_weather JOIN races USING (race_id)
    UNION ALL SELECT series_id, 'timing', false
    FROM lap_times JOIN race_sessions USING (session_id) JOIN races USING (race_id)
    UNION ALL SELECT series_id, feed, true FROM {refreshed_rows}
)
SELECT series_id,
       count(*) FILTER (kind = 'results' AND added) AS new_results,
       count(*) FILTER (kind = 'timing' AND added) AS new_laps,
       count(*) FILTER (kind = 'weather' AND added) AS new_weather,
       count(*) FILTER (kind = 'results') AS total_results,
       count(*) FILTER (kind = 'timing') AS total_laps,
       count(*) FILTER (kind = 'weather') AS total_weather,
       count(*) FILTER (kind = 'race') AS total_races
FROM facts
GROUP BY ALL
