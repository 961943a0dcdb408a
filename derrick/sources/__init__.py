"""Source tables, declared schemas, the lake and the mart store."""

from derrick.sources.schemas import SCHEMAS, TIME_COLUMNS, FACT_TABLES, conform
from derrick.sources.tables import JdbcSource, read_table, read_tables, scan_query
from derrick.sources.lake import shared_work_dir, write_by_date, write_snapshot
from derrick.sources.releases import publish_mart, read_mart

__all__ = [
    "SCHEMAS",
    "TIME_COLUMNS",
    "FACT_TABLES",
    "conform",
    "JdbcSource",
    "read_table",
    "read_tables",
    "scan_query",
    "publish_mart",
    "read_mart",
    "shared_work_dir",
    "write_by_date",
    "write_snapshot",
]
