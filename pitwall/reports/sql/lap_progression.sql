SELECT lap_id, s.series_id, season, round, code AS driver_code, lap_number, lap_time_ms,
       lap_time_ms / 1000 AS lap_time_sec
FROM lap_times JOIN {placed_sessions} s USING (session_id) JOIN drivers USING (driver_id)
SEMI JOIN {fastest_pair} p
  ON p.series_id = s.series_id AND p.season = s.season AND p.round = s.round
      AND p.driver_code = code
WHERE session_type = 'R' AND lap_time_ms IS NOT NULL
