"""Structured Streaming jobs that incrementally update labels and features as fact rows arrive."""

from forecourt.streaming.activations import (
    stream_open_conversions,
    stream_outcome_labels,
)
from forecourt.streaming.engagement import (
    stream_app_views,
    stream_email_engagement,
    stream_points_balance,
)
from forecourt.streaming.purchases import (
    stream_purchase_features,
    stream_scoring_eligibility,
)
from forecourt.streaming.runner import Pace

__all__ = [
    "Pace",
    "stream_app_views",
    "stream_email_engagement",
    "stream_open_conversions",
    "stream_outcome_labels",
    "stream_points_balance",
    "stream_purchase_features",
    "stream_scoring_eligibility",
]
