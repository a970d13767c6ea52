SELECT series_id, season, round, driver_id,
       driver_code || ' (' || left(constructor, 12) || ')' || chr(10)
           || left(replace(replace(race_name, 'Grand Prix', 'GP'), 'Saudi Arabian', 'Saudi'), 20)
           AS axis_label,
       printf(if(positions_gained = 0, '%d', '%+d') || ' (P%d → P%d)',
           positions_gained, grid, position)
           AS value_label
FROM {grid_vs_finish}
