"""DuckDB reference query for the monitor workbook catalog, run against the input tables."""

MONITOR_FILE_CATALOG = """
SELECT source_file, position::INTEGER AS position, split(source_file, ',')[position + 1] AS piece
FROM (
    SELECT source_file, unnest(range(max(len(split(source_file, ','))) OVER ())) AS position
    FROM (SELECT path[9:-6] AS source_file FROM workbooks WHERE path LIKE 'monitor/%.xlsx'))
"""
