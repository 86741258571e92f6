"""Schema definitions for the pipeline's records."""

from collections.abc import Iterable

# JSON keys of the two event types, in serialization order. The corresponding table columns use
# the same names in lowercase.
TOUCHPOINT_KEYS = ("entryTime", "customerId", "regarding", "subject", "description")
FEEDBACK_KEYS = ("Customer", "customerId", "GeneratedText", "imageUrl")

TOUCHPOINT = ", ".join(f"{key.lower()} string" for key in TOUCHPOINT_KEYS)
FEEDBACK = ", ".join(f"{key.lower()} string" for key in FEEDBACK_KEYS)

STREAMS = ("touchpoint", "feedback")
EVENT = "event_id bigint, shard_id bigint, enqueued_at timestamp, payload binary"
QUARANTINED_EVENT = (
    "event_id bigint, enqueued_at timestamp, reject_reason string, payload binary"
)

ACTIVITY = (
    "activityid string, versionnumber bigint, createdon timestamp, modifiedon timestamp, "
    "subject string, regardingobjectid struct<id:string,name:string>, description string, "
    "regardingobjecttypecode string, statecode int"
)

# One CRM export per channel. Channel order is the tiebreaker for activities with equal timestamps.
EXPORTS = {
    "email": (
        f"{ACTIVITY}, directioncode boolean, parentactivityid string, sender string, "
        "torecipients array<string>"
    ),
    "task": f"{ACTIVITY}, category string, scheduledend timestamp",
    "phonecall": (
        f"{ACTIVITY}, category string, directioncode boolean, phonenumber string, "
        "actualdurationminutes int"
    ),
}
CHANNELS = tuple(EXPORTS)

REJECTED_ACTIVITY = (
    "channel string, activityid string, versionnumber bigint, regarding string, subject string, "
    "reject_reason string"
)

CHAT_CALL = (
    "call_id bigint, called_at timestamp, customerid string, customer string, http_status int, "
    "response string"
)
IMAGE_CALL = "call_id bigint, called_at timestamp, chat_call_id bigint, http_status int, response string"

FEEDBACK_REQUEST = "request_id bigint, requested_at timestamp, customerid string"
ERASURE_REQUEST = FEEDBACK_REQUEST


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    source: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise if any ``required`` name is missing from ``columns`` (case-insensitive)."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks: {', '.join(missing)}")
