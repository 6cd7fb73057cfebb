"""Sources: exported source tables, CSV part files, the order topic and stored results."""
from orderlens.sources.stored import (
    compact_daily_table,
    compact_keyed_table,
    read_appended_table,
    read_archive,
    read_daily_table,
    read_keyed_table,
    read_quarantine,
)
from orderlens.sources.tables import SOURCE_TABLES, read_source_table, read_source_tables, table_path
from orderlens.sources.topic import (
    kafka_read_options,
    kafka_topic_batch,
    kafka_topic_stream,
    read_topic,
    topic_stream,
    topic_table_stream,
)

__all__ = [
    "SOURCE_TABLES",
    "compact_daily_table",
    "compact_keyed_table",
    "kafka_read_options",
    "kafka_topic_batch",
    "kafka_topic_stream",
    "read_appended_table",
    "read_archive",
    "read_daily_table",
    "read_keyed_table",
    "read_quarantine",
    "read_source_table",
    "read_source_tables",
    "read_topic",
    "table_path",
    "topic_stream",
    "topic_table_stream",
]
