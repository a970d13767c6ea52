"""Incremental loads for the lookup name, circuit, driver, team, race and session dimensions."""
