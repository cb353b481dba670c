"""The event catalogue: which events exist, what their payloads carry, what they do.

Every payload is a JSON object whose fields sit under a top-level ``data`` object.
Adding an event type means adding one entry here; parsing, validation and the
projection read this table instead of branching on type names.
"""

from __future__ import annotations

from dataclasses import dataclass

POST_CREATED = "post_created"
POST_SHARE_CREATED = "post_share_created"
POST_DESCRIPTION_EDITED = "post_description_edited"
POST_DELETED = "post_deleted"
TAG_ASSOCIATED = "tag_associated"
TAG_DISSOCIATED = "tag_dissociated"
POST_STATUS_CHANGED_TO_PUBLISH = "post_status_changed_to_publish"
POST_STATUS_CHANGED_TO_DRAFT = "post_status_changed_to_draft"
PUBLISH_TIME_EDITED = "publish_time_edited"

# Payload fields under "data" for each known event type, in schema order.
EVENT_FIELDS: dict[str, tuple[str, ...]] = {
    POST_CREATED: ("post_id", "status", "account_id", "created_at"),
    POST_SHARE_CREATED: ("post_id", "share_of", "status", "account_id", "created_at"),
    POST_DESCRIPTION_EDITED: ("id", "post_id", "description", "created_at"),
    POST_DELETED: ("id", "post_id", "created_at"),
    TAG_ASSOCIATED: ("id", "post_id", "tag_id", "created_at"),
    TAG_DISSOCIATED: ("id", "post_id", "tag_id", "created_at"),
    POST_STATUS_CHANGED_TO_PUBLISH: ("id", "post_id", "status", "created_at"),
    POST_STATUS_CHANGED_TO_DRAFT: ("id", "post_id", "status", "created_at"),
    PUBLISH_TIME_EDITED: ("id", "post_id", "publish_time", "created_at"),
}

KNOWN_TYPES: tuple[str, ...] = tuple(EVENT_FIELDS)

# Seven-type mode: draft and publish-time events are ignored entirely.
SEVEN_TYPES: tuple[str, ...] = tuple(
    t for t in KNOWN_TYPES if t not in (POST_STATUS_CHANGED_TO_DRAFT, PUBLISH_TIME_EDITED))

# Fields of the wide parsed record, in output order.  Timestamp fields are read
# as text and converted by the strict time rule.
TEXT_FIELDS: tuple[str, ...] = (
    "id", "post_id", "share_of", "status", "account_id", "tag_id", "description")
TIME_FIELDS: tuple[str, ...] = ("created_at", "publish_time")
PAYLOAD_FIELDS: tuple[str, ...] = TEXT_FIELDS + TIME_FIELDS

POST_INSERT_TYPES: tuple[str, ...] = (POST_CREATED, POST_SHARE_CREATED)
LINK_INSERT_TYPES: tuple[str, ...] = (TAG_ASSOCIATED,)
TAG_TYPES: tuple[str, ...] = (TAG_ASSOCIATED, TAG_DISSOCIATED)


@dataclass(frozen=True)
class UpdateGroup:
    """One mutable column of a target table and the events that set it.

    The events of a group compete: for each key, the one with the highest
    position is the latest write.  ``source`` is the parsed field that carries the
    new value; ``sanitize`` applies the stored-description rule to it.
    """

    column: str
    types: tuple[str, ...]
    source: str
    sanitize: bool = False


POST_UPDATE_GROUPS: tuple[UpdateGroup, ...] = (
    UpdateGroup("description", (POST_DESCRIPTION_EDITED,), "description", sanitize=True),
    UpdateGroup("status", (POST_STATUS_CHANGED_TO_PUBLISH, POST_STATUS_CHANGED_TO_DRAFT), "status"),
    UpdateGroup("publish_at", (PUBLISH_TIME_EDITED,), "publish_time"),
    UpdateGroup("deleted_at", (POST_DELETED,), "created_at"),
)

LINK_UPDATE_GROUPS: tuple[UpdateGroup, ...] = (
    UpdateGroup("deleted_at", (TAG_DISSOCIATED,), "created_at"),
)

POST_UPDATE_TYPES: tuple[str, ...] = tuple(t for g in POST_UPDATE_GROUPS for t in g.types)

# The field an update event assigns; NULL there makes the event unusable.
ASSIGNED_FIELD: dict[str, str] = {
    t: g.source for g in POST_UPDATE_GROUPS + LINK_UPDATE_GROUPS for t in g.types}


def types_with_field(field: str, types: tuple[str, ...] = KNOWN_TYPES) -> tuple[str, ...]:
    """Known types whose payload schema declares ``field``."""
    return tuple(t for t in types if field in EVENT_FIELDS[t])


def restrict_groups(groups: tuple[UpdateGroup, ...], types: tuple[str, ...]) -> tuple[UpdateGroup, ...]:
    """Keep only the event types in ``types``; drop groups left without events."""
    out = []
    for g in groups:
        kept = tuple(t for t in g.types if t in types)
        if kept:
            out.append(UpdateGroup(g.column, kept, g.source, g.sanitize))
    return tuple(out)
