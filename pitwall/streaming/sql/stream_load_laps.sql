SELECT * FROM {load_laps}
