SELECT * FROM grid_cells
