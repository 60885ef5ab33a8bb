"""Country and indicator catalogs, downloaded as CSV files."""
