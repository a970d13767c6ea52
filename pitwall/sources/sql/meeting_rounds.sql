SELECT series_id, season, meeting_key, max(place) OVER meeting AS round,
       date_start, meeting_name, circuit_short_name
FROM {scan_meetings}
WHERE season IS NOT NULL AND meeting_key IS NOT NULL
WINDOW meeting AS (PARTITION BY series_id, season, meeting_key)
QUALIFY place = min(place) OVER meeting
