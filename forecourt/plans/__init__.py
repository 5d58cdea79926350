"""Jobs that build and maintain the model datasets and their upstream tables."""

from forecourt.plans.blocks import (
    app_view_counts,
    app_view_flags,
    average_ticket,
    cross_sell,
    email_engagement,
    payment_groups,
    peak_share,
    points_balance,
    preferred_payment,
    purchase_cadence,
    spend_and_ticket,
    spend_totals,
    trailing_counts,
    transaction_counts,
    weekend_and_peak_share,
    weekend_share,
)
from forecourt.plans.cohorts import (
    activation_label,
    activation_latency,
    eligible_users,
    first_activation,
    scoring_cohort,
    training_cohort,
)
from forecourt.plans.datasets import (
    assemble_features,
    equal_lookback_features,
    labelled_scoring_set,
    outcome_labels,
    scoring_set,
    training_set,
)
from forecourt.plans.incremental import daily_purchase_merge, first_activation_upsert
from forecourt.plans.release import publish_model_datasets, read_release
from forecourt.plans.snapshots import scoring_set_refresh, scoring_snapshot_backfill
from forecourt.plans.staging import (
    email_events,
    history_before_anchor,
    normalize_user_keys,
    purchase_gaps,
    resolve_contacts,
    resolve_devices,
    scoped_transactions,
    validated_purchase_load,
)
from forecourt.plans.timelines import (
    points_balance_history,
    send_day_features,
    user_daily_timeline,
)
from forecourt.plans.warehouse import deliver_model_tables

__all__ = [
    "activation_label",
    "activation_latency",
    "app_view_counts",
    "app_view_flags",
    "assemble_features",
    "average_ticket",
    "cross_sell",
    "daily_purchase_merge",
    "deliver_model_tables",
    "eligible_users",
    "email_engagement",
    "email_events",
    "equal_lookback_features",
    "first_activation",
    "first_activation_upsert",
    "history_before_anchor",
    "labelled_scoring_set",
    "normalize_user_keys",
    "outcome_labels",
    "payment_groups",
    "peak_share",
    "points_balance",
    "points_balance_history",
    "preferred_payment",
    "publish_model_datasets",
    "purchase_cadence",
    "purchase_gaps",
    "read_release",
    "resolve_contacts",
    "resolve_devices",
    "scoped_transactions",
    "scoring_cohort",
    "scoring_set",
    "scoring_set_refresh",
    "scoring_snapshot_backfill",
    "send_day_features",
    "spend_and_ticket",
    "spend_totals",
    "trailing_counts",
    "training_cohort",
    "training_set",
    "transaction_counts",
    "user_daily_timeline",
    "validated_purchase_load",
    "weekend_and_peak_share",
    "weekend_share",
]
