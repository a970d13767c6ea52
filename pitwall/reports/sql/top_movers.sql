SELECT series_id, season, round, driver_id, driver_code, grid, position, positions_gained,
       row_number() OVER (PARTITION BY series_id ORDER BY rising) AS bar_order
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY series_id ORDER BY positions_gained, season, round, position, driver_id
           ) AS rising,
           row_number() OVER (
               PARTITION BY series_id ORDER BY -positions_gained, season, round, position, driver_id
           ) AS falling,
           bool_and(positions_gained = 0) OVER (PARTITION BY series_id) AS nobody_moved
    FROM {grid_vs_finish}
)
WHERE (positions_gained > 0 AND falling <= 8) OR (positions_gained < 0 AND rising <= 8)
   OR (nobody_moved AND rising <= 15)
