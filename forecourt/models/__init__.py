"""Spark ML jobs for training, evaluating and applying activation models."""

from forecourt.models.explanation import activation_drivers, activation_score_reasons
from forecourt.models.propensity import ActivationModel
from forecourt.models.scoring import (
    activation_model_evaluation,
    activation_scores,
    campaign_target_list,
    score_with_stored_model,
    train_activation_model,
)
from forecourt.models.similarity import activated_lookalikes, behaviour_segments
from forecourt.models.timing import time_to_activation_model, walk_forward_scores
from forecourt.models.uplift import email_activation_uplift
from forecourt.models.validation import (
    activation_cross_validation,
    activation_model_selection,
)

__all__ = [
    "ActivationModel",
    "activated_lookalikes",
    "activation_cross_validation",
    "activation_drivers",
    "activation_model_evaluation",
    "activation_model_selection",
    "activation_score_reasons",
    "activation_scores",
    "behaviour_segments",
    "campaign_target_list",
    "email_activation_uplift",
    "score_with_stored_model",
    "time_to_activation_model",
    "train_activation_model",
    "walk_forward_scores",
]
