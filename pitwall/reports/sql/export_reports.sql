-- Describes the reports' columns through their rows, so an empty report is left out here.
WITH report_rows(report, doc) AS (
    SELECT 'avg_lap_times', to_json(r) FROM {avg_lap_times} r
    UNION ALL SELECT 'grid_vs_finish', to_json(r) FROM {grid_vs_finish} r
    UNION ALL SELECT 'tyre_performance', to_json(r) FROM {tyre_performance} r
    UNION ALL SELECT 'temp_vs_lap', to_json(r) FROM {temp_vs_lap} r
    UNION ALL SELECT 'driver_statistics', to_json(r) FROM {driver_statistics} r
    UNION ALL SELECT 'constructor_standings', to_json(r) FROM {constructor_standings} r
), cells AS (
    SELECT report, unnest(json_keys(doc)) AS column_name, unnest(doc ->> '$.*') AS cell
    FROM report_rows
)
SELECT report, column_name, count(*) AS row_count, count(nullif(cell, '')) AS filled_count,
       CASE WHEN column_name IN ('race_name', 'driver_code', 'forename', 'surname', 'constructor',
                                 'status', 'compound', 'nationality')
            THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM cells
GROUP BY report, column_name
