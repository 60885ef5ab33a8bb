"""Statistical cubes in long format: slices, PMI series and maintenance."""
