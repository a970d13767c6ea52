SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY avg_lap_time_ms, driver_id) AS pace_rank,
       season, round, driver_id, driver_code, avg_lap_time_ms
FROM (FROM {avg_lap_times} QUALIFY rank() OVER (PARTITION BY series_id ORDER BY season, round) = 1)
QUALIFY pace_rank <= 2 AND count(*) OVER (PARTITION BY series_id) >= 2
