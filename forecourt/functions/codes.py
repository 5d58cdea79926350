"""Column expressions for parsing source system keys and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.config import SourceCodes


def parse_numeric_id(text: Column) -> Column:
    """Parse a digit-only string as a bigint. Return null for signs, whitespace, other characters or overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def user_id_of(user_key: Column, codes: SourceCodes) -> Column:
    """The user id inside a prefixed key such as ``Customer#000012345``; null if the key is malformed."""
    return parse_numeric_id(
        F.substring(user_key, codes.key_prefix_length + 1, codes.key_id_length)
    )


def is_in_scope(codes: SourceCodes) -> Column:
    """Return whether a purchase row is a consumer purchase of fuel or store goods."""
    return (
        F.col("merchant").isin(*codes.fuel_merchants, *codes.store_merchants)
        & F.col("channel").isin(*codes.channels)
        & F.col("account_type").isin(*codes.account_types)
    )


def merchant_category(merchant: Column, codes: SourceCodes) -> Column:
    """Classify the merchant of an in-scope purchase as ``fuel`` or ``store``."""
    return F.when(merchant.isin(*codes.fuel_merchants), "fuel").otherwise("store")


def payment_group_of(method: Column, codes: SourceCodes) -> Column:
    """Map a payment method to its payment group. Unmapped values and nulls pass through unchanged."""
    groups = [
        F.when(method.isin(*labels), group)
        for group, labels in codes.payment_groups.items()
    ]
    return F.coalesce(*groups, method)


def is_view(event_name: Column, codes: SourceCodes) -> Column:
    """Return whether an app event is an offer view. The pattern uses DOTALL mode, so a dot also matches newlines."""
    return event_name.rlike(f"(?s){codes.view_pattern}")
