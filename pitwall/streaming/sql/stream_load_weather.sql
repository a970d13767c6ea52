SELECT * FROM {load_weather}
