SELECT series_id, season, round, driver_id, driver_code, layout,
       row_number() OVER (
           PARTITION BY series_id ORDER BY season, round, avg_lap_time_ms, driver_id
       ) AS bar_order,
       avg_lap_time_sec, fastest_lap_sec, lap_count
FROM (
    SELECT *, rank() OVER (PARTITION BY series_id ORDER BY season, round) AS race_rank,
           if(count(DISTINCT [driver_code]) OVER (PARTITION BY series_id) = 1,
               'by_race', 'by_driver')
               AS layout
    FROM {avg_lap_times}
)
WHERE layout = 'by_race' OR race_rank = 1
