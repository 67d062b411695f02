"""Sources: topic logs (exported folders or Kafka) and consumer-group state."""

from tidemark.sources.logs import (
    keyed_records,
    read_log,
    read_log_stream,
    table_path,
)

__all__ = ["keyed_records", "read_log", "read_log_stream", "table_path"]
