SELECT * FROM {load_results}
