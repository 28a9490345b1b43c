"""Feed readers and table writers."""

from martkit.sources.feeds import (
    FEED_SCHEMAS,
    read_feed,
    read_raw_csv,
    stamp_ingestion,
    select_batches,
)
from martkit.sources.tables import (
    write_partitions,
    rewrite_partitioned,
    read_partitioned,
    publish_table,
    read_published,
)

__all__ = [
    "FEED_SCHEMAS",
    "read_feed",
    "read_raw_csv",
    "stamp_ingestion",
    "select_batches",
    "write_partitions",
    "rewrite_partitioned",
    "read_partitioned",
    "publish_table",
    "read_published",
]
