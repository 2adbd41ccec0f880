"""Reading topic logs and replicated tables; writing topics; formats."""

from logweave.sources.topics import (
    LOG_COLUMNS,
    load_table,
    table_path,
    distinct_positions,
    read_topic,
    read_topic_pattern,
    validate_schema,
)
from logweave.sources.global_table import changelog_versions, table_as_of, table_final_state

__all__ = [
    "LOG_COLUMNS",
    "load_table",
    "table_path",
    "distinct_positions",
    "read_topic",
    "read_topic_pattern",
    "validate_schema",
    "changelog_versions",
    "table_as_of",
    "table_final_state",
]
