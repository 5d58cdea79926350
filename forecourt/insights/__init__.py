"""Reports on features, purchasing behaviour, marketing and activation."""

from forecourt.insights.activation import (
    activation_survival_curve,
    app_retention_by_cohort,
    lifecycle_activation_forecast,
)
from forecourt.insights.buying import (
    payment_mix_by_month,
    purchase_hour_profile,
    site_activation_rates,
    spend_around_activation,
)
from forecourt.insights.estimates import (
    approx_audience_overlap,
    approx_heavy_keys,
    approx_ticket_quantiles,
    approx_trailing_buyers,
)
from forecourt.insights.features import (
    activation_rate_by_feature_bin,
    feature_correlations,
    feature_drift,
    feature_profile,
)
from forecourt.insights.households import identity_clusters
from forecourt.insights.marketing import (
    campaign_holdout_lift,
    email_open_matching,
    last_touch_before_activation,
)

__all__ = [
    "activation_rate_by_feature_bin",
    "activation_survival_curve",
    "app_retention_by_cohort",
    "approx_audience_overlap",
    "approx_heavy_keys",
    "approx_ticket_quantiles",
    "approx_trailing_buyers",
    "campaign_holdout_lift",
    "email_open_matching",
    "feature_correlations",
    "feature_drift",
    "feature_profile",
    "identity_clusters",
    "last_touch_before_activation",
    "lifecycle_activation_forecast",
    "payment_mix_by_month",
    "purchase_hour_profile",
    "site_activation_rates",
    "spend_around_activation",
]
