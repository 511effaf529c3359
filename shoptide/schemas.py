"""Record schemas, defined as mappings from field name to Spark type."""

Fields = dict[str, str]

# Shop event fields, in the same order as the CSV header and the JSON message payload.
EVENT_FIELDS: Fields = {
    "event_time": "string",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}

# All event fields except the event time.
DETAIL_FIELDS: Fields = {
    name: dtype for name, dtype in EVENT_FIELDS.items() if name != "event_time"
}

MESSAGE_FIELDS: Fields = {
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "appended_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

# Schema shared by changelog lines and push request rows.
KPI_FIELDS: Fields = {
    "window_start": "string",
    "window_end": "string",
    "event_type": "string",
    "event_count": "bigint",
}


def to_ddl(fields: Fields) -> str:
    """Convert a field mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
