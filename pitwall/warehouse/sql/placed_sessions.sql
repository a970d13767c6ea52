-- The sessions of a known type and race.
SELECT * EXCLUDE (name_id, kind, name), name AS session_type
FROM race_sessions JOIN races USING (race_id) JOIN lookup_names ON name_id = session_type_id
