SELECT series_id, source, last_season, last_round, last_event,
       count(*) OVER writes AS write_count,
       max([coalesce(last_season, 0), coalesce(last_round, 0)]) OVER writes
           > [coalesce(last_season, 0), coalesce(last_round, 0)] AS rewound
FROM progress_log
WINDOW writes AS (PARTITION BY series_id, source)
QUALIFY write_id = max(write_id) OVER writes
