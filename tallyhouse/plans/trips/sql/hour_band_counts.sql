SELECT * FROM hour_bands
