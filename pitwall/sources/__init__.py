"""Read raw responses from the results, timing and weather feeds and flatten them to typed rows."""
