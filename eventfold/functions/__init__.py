"""Column expressions and the event catalogue."""

from eventfold.functions.catalog import (
    EVENT_FIELDS, KNOWN_TYPES, LINK_UPDATE_GROUPS, POST_UPDATE_GROUPS, SEVEN_TYPES, UpdateGroup)
from eventfold.functions.payload import (
    decode_payload, is_json_object, parse_event_time, payload_struct, sanitize_description)

__all__ = [
    "EVENT_FIELDS", "KNOWN_TYPES", "LINK_UPDATE_GROUPS", "POST_UPDATE_GROUPS", "SEVEN_TYPES",
    "UpdateGroup", "decode_payload", "is_json_object", "parse_event_time", "payload_struct",
    "sanitize_description",
]
