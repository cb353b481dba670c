"""Readers and writers for the event log and the stored tables."""

from eventfold.sources.envelope import (
    ENVELOPE_SCHEMA, envelope_project, event_batch_source, read_events, stream_events)
from eventfold.sources.tables import (
    CHECKPOINT_SCHEMA, POST_SCHEMA, POST_TAG_SCHEMA, append_sink, conform, last_position,
    read_post_tags, read_posts, read_table, register_table, write_checkpoint, write_table)

__all__ = [
    "ENVELOPE_SCHEMA", "envelope_project", "event_batch_source", "read_events", "stream_events",
    "CHECKPOINT_SCHEMA", "POST_SCHEMA", "POST_TAG_SCHEMA", "append_sink", "conform",
    "last_position", "read_post_tags", "read_posts", "read_table", "register_table",
    "write_checkpoint", "write_table",
]
