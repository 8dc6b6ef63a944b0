"""Named queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet file per table (see ``roadpulse.schemas``).
"""
