"""Readers of the landed tables, batch and streaming."""

from airstream.sources.tables import (
    BUS_RECORDS_SCHEMA,
    FRAMES_SCHEMA,
    MESSAGES_SCHEMA,
    read_table,
    stream_table,
)

__all__ = ["BUS_RECORDS_SCHEMA", "FRAMES_SCHEMA", "MESSAGES_SCHEMA", "read_table", "stream_table"]
