-- Each record e of the current responses, with its place.
SELECT * EXCLUDE (records), unnest(range(len(records))) AS pos, unnest(records) AS e
FROM {current_lists}
