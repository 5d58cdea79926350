"""The activation model: feature preprocessing and a Spark ML classifier, fitted and saved as one pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import Settings
from forecourt.sources import VersionedFolder

# Nulls in these features are informative: no fuel purchases, no store purchases, or only one purchase day.
_INFORMATIVE_NULL_FEATURES = ("spend_fuel", "spend_store", "mean_gap_days")


class Term(NamedTuple):
    """A numeric model input, defined by its source feature and the SQL expression that computes it."""

    feature: str
    expression: str


def base_terms(settings: Settings) -> dict[str, Term]:
    """Build signed-log terms for the numeric features and one-hot terms for the payment groups.

    Numeric features become ``sign(x) * ln(1 + |x|)``, with nulls imputed as 0. The transforms are stateless, so
    applying them before splitting into folds causes no data leakage. Unseen payment labels encode as all zeros.
    """
    terms = {
        name: Term(name, f"coalesce(signum(`{name}`) * log1p(abs(`{name}`)), 0D)")
        for name in settings.numeric_features
    }
    for group in settings.codes.payment_groups:
        escaped_group = group.replace("\\", "\\\\").replace("'", "\\'")
        terms[f"payment_{group.lower()}"] = Term(
            "payment_group", f"double(payment_group <=> '{escaped_group}')"
        )
    return terms


def model_terms(settings: Settings) -> dict[str, Term]:
    """Return the base terms plus missing-value indicators that distinguish null from zero."""
    indicators = {
        f"{name}_missing": Term(name, f"double(`{name}` IS NULL)")
        for name in _INFORMATIVE_NULL_FEATURES
    }
    return base_terms(settings) | indicators


def build_feature_pipeline(terms: Mapping[str, Term]) -> PipelineModel:
    """Build a pipeline that adds each term as ``term_<position>`` and assembles them into a ``features`` vector."""
    columns = [f"term_{position}" for position in range(len(terms))]
    select_list = ", ".join(
        f"{term.expression} AS {column}"
        for term, column in zip(terms.values(), columns)
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=columns, outputCol="features"),
        ]
    )


def logistic(penalty: float = 0.01, **options: Any) -> LogisticRegression:
    """Create the default classifier, a ridge logistic regression on standardised terms."""
    return LogisticRegression(regParam=penalty, **{"tol": 1e-5, **options})


def fit_classifier(features_df: DataFrame, estimator: Estimator) -> Transformer:
    """Fit the estimator on ``features`` and ``label``.

    Single-class input yields a constant model that predicts that class. Empty input yields one that predicts 0.
    """
    min_label, max_label = features_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SQLTransformer(
            statement=f"SELECT *, double({min_label or 0}) AS score FROM __THIS__"
        )
    return estimator.fit(features_df)


def with_score(
    model: Transformer, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the positive-class probability as ``output_col``, dropping the model's intermediate columns."""
    scored_df = model.transform(df)
    score = (
        vector_to_array("probability")[1]
        if "probability" in scored_df.columns
        else F.col("score")
    )
    return scored_df.select(*df.columns, score.alias(output_col))


@dataclass(frozen=True)
class ActivationModel:
    """A fitted pipeline that computes an activation score from dataset columns."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        terms: Mapping[str, Term],
        estimator: Estimator | None = None,
    ) -> ActivationModel:
        """Fit a model of ``label`` on the terms. Materialize ``df`` first, as it is scanned several times."""
        feature_pipeline = build_feature_pipeline(terms)
        classifier = fit_classifier(
            feature_pipeline.transform(df), estimator or logistic()
        )
        return cls(PipelineModel([*feature_pipeline.stages, classifier]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ActivationModel:
        """Load the latest model version from ``folder``."""
        versions = VersionedFolder(spark, folder)
        return cls(
            PipelineModel.load(versions.folder.path(versions.require()["pipeline"]))
        )

    def save(self, spark: SparkSession, folder: str, **notes: Any) -> None:
        """Save a new model version to ``folder``. The previous version stays current until this one is committed."""
        versions = VersionedFolder(spark, folder)
        name = versions.new_data_name()
        self.pipeline.save(versions.folder.path(name))
        versions.commit({"pipeline": name, "notes": notes})

    @property
    def classifier(self) -> Transformer:
        """The fitted classifier, which is the last pipeline stage."""
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each row's activation probability as ``output_col``, which is never null."""
        return with_score(self.pipeline, df, output_col)
