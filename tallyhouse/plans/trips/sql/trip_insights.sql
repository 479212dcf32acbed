SELECT measure AS section, bin_no AS ix, 0 AS iy, trip_count
FROM histograms
WHERE measure <> 'trip_duration'
UNION ALL SELECT 'pickup_grid', ix, iy, pickup_count FROM grid_cells WHERE pickup_count > 0
UNION ALL SELECT 'dropoff_grid', ix, iy, dropoff_count FROM grid_cells WHERE dropoff_count > 0
UNION ALL SELECT 'band_sample', band_start, 0, least(open_count, 10000) FROM hour_bands
