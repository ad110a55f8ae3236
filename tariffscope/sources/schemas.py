"""Declared schemas of the five billing tables.

The column order and types are the ones the billing tables are declared
with; every reader and writer in the library uses them, so a feed is never
schema-inferred.  The first column of each table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_RATE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)

TARIFFS = StructType(
    [
        StructField("tariff_name", StringType()),
        StructField("messages_included", IntegerType()),
        StructField("mb_per_month_included", IntegerType()),
        StructField("minutes_included", IntegerType()),
        StructField("rub_monthly_fee", IntegerType()),
        StructField("rub_per_gb", MONEY_RATE),
        StructField("rub_per_message", MONEY_RATE),
        StructField("rub_per_minute", MONEY_RATE),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", IntegerType()),
        StructField("city", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("reg_date", DateType()),
        StructField("churn_date", DateType()),
        StructField("tariff", StringType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)

CALLS = StructType(
    [
        StructField("id", LongType()),
        StructField("call_date", DateType()),
        StructField("duration", AMOUNT),
        StructField("user_id", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

INTERNET = StructType(
    [
        StructField("id", LongType()),
        StructField("session_date", DateType()),
        StructField("mb_used", AMOUNT),
        StructField("user_id", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("id", LongType()),
        StructField("message_date", DateType()),
        StructField("user_id", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# Contacts with customer service; not one of the five billing tables.
CONTACTS = StructType(
    [
        StructField("contact_id", LongType()),
        StructField("contact_date", DateType()),
        StructField("topic", StringType()),
        StructField("rating", IntegerType()),
        StructField("user_id", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "tariffs": TARIFFS,
    "users": USERS,
    "calls": CALLS,
    "internet": INTERNET,
    "messages": MESSAGES,
}

# Primary key of each table (its first column) and the one declared reference.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
FOREIGN_KEYS: dict[str, tuple[str, str, str]] = {"internet": ("user_id", "users", "user_id")}

# Usage feeds: service name -> (table, date column, amount column or None).
SERVICES: dict[str, tuple[str, str | None]] = {
    "calls": ("call_date", "duration"),
    "internet": ("session_date", "mb_used"),
    "messages": ("message_date", None),
}

# Text columns limited to 50 characters by the source schema.
TEXT_LIMITS: dict[str, int] = {"city": 50, "first_name": 50, "last_name": 50, "tariff": 50}

# Subscriber columns without the extraction time, as the source declares them.
SUBSCRIBER_COLUMNS = [f.name for f in USERS.fields if f.name != "updated_at"]
