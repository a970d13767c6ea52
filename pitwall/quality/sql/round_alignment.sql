SELECT m.series_id, m.season, meeting_key, m.round AS timing_round, c.round AS calendar_round,
       CASE WHEN c.round IS NULL THEN 'unmatched' WHEN c.round = m.round THEN 'aligned'
            ELSE 'shifted' END AS verdict
FROM (SELECT *, {as_date: left(date_start, 10)} AS start_day FROM {meeting_rounds}) m
LEFT JOIN {scan_race_calendar} c
  ON c.series_id = m.series_id AND c.season = m.season AND c.round IS NOT NULL
 AND make_date(race_date // 10000, race_date // 100 % 100, race_date % 100) - start_day
     BETWEEN 0 AND 3
QUALIFY row_number() OVER (
    PARTITION BY m.series_id, m.season, meeting_key ORDER BY race_date, c.round
) = 1
