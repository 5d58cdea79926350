"""Declared schemas of the source tables.

``users.user_id`` must be non-null and unique. All other columns are nullable, other tables may contain
duplicate rows, and referential integrity is not required.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "users": _table(user_id=_ID, registered_at=_TIME),
    "purchases": _table(
        user_key=_TEXT,
        tx_id=_TEXT,
        tx_date=_DAY,
        tx_at=_TIME,
        merchant=_TEXT,
        channel=_TEXT,
        account_type=_TEXT,
        site=_TEXT,
        payment_method=_TEXT,
        amount=_AMOUNT,
        loaded_at=_TIME,
    ),
    "app_activity": _table(user_key=_TEXT, activity_at=_TIME, loaded_at=_TIME),
    "points_ledger": _table(
        user_key=_TEXT, entry_date=_DAY, amount=_AMOUNT, loaded_at=_TIME
    ),
    "email_sends": _table(
        contact_key=_TEXT, event_at=_TIME, event_type=_TEXT, loaded_at=_TIME
    ),
    "email_opens": _table(
        contact_key=_TEXT, event_at=_TIME, event_type=_TEXT, loaded_at=_TIME
    ),
    "contacts": _table(contact_key=_TEXT, user_ref=_TEXT),
    "devices": _table(user_id=_ID, device_id=_TEXT),
    "app_events": _table(
        device_id=_TEXT, event_date=_DAY, event_name=_TEXT, loaded_at=_TIME
    ),
}

# The nine feature source tables plus optional tables, which are required only by the jobs that read them.
ALL_SCHEMAS = SCHEMAS | {
    "campaigns": _table(user_id=_ID, campaign_date=_DAY, arm=_TEXT)
}

ID_COLUMNS = ("user_id", "user_key", "user_ref", "contact_key", "device_id", "tx_id")

# The event-time column of each table. The two link tables have none.
DATE_COLUMNS = {
    "users": "registered_at",
    "purchases": "tx_date",
    "app_activity": "activity_at",
    "points_ledger": "entry_date",
    "email_sends": "event_at",
    "email_opens": "event_at",
    "app_events": "event_date",
}

FACT_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if "loaded_at" in schema.names
)


class SchemaError(ValueError):
    """Raised when a source table is missing a declared column or has a column of the wrong type."""


def key_column(table: str) -> str:
    """Return the name of the table's entity key column (user, contact or device)."""
    return SCHEMAS[table].names[0]


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing all missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in ALL_SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
