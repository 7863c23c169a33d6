"""Sources: Parquet tables, CSV files and CSV text held in a column."""
from reelstat.sources.tables import (
    from_rows,
    literal_frame,
    preview,
    read_table,
    register_views,
    run_sql,
    schema_report,
)

__all__ = [
     "from_rows",
    "literal_frame", "preview",
    "read_table", "register_views", "run_sql", "schema_report",
]
