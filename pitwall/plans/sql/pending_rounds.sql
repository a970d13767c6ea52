SELECT series_id, source, season, round,
       row_number() OVER (PARTITION BY series_id, source ORDER BY season, round) AS load_order
FROM (
    SELECT series_id, 'results' AS source, season, round FROM {scan_race_calendar}
    UNION SELECT series_id, 'timing', season, round FROM {meeting_rounds}
    UNION SELECT series_id, 'weather', season, round FROM races
) LEFT JOIN {load_progress} USING (series_id, source)
WHERE season IS NOT NULL AND round IS NOT NULL
  AND (write_count IS NULL OR [season, round] > [coalesce(last_season, 0), coalesce(last_round, 0)])
