SELECT l.response_id, l.pos, l.series_id, l.session_key, l.driver_number, l.lap_number,
       s.pos AS stint_pos, s.compound, coalesce(s.tyre_age = 0, false)::BIGINT AS fresh_tyre
FROM {valid_laps} l
LEFT JOIN {scan_stints} s
  ON s.series_id = l.series_id AND s.session_key = l.session_key
 AND s.driver_number = l.driver_number AND l.lap_number BETWEEN s.lap_start AND s.lap_end
QUALIFY row_number() OVER (PARTITION BY l.response_id, l.pos ORDER BY s.pos) = 1
