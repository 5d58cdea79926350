"""Feature scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardised(reference_df: DataFrame, columns: Sequence[Column]) -> Column:
    """Return an array of z-scores, using each column's mean and sample standard deviation in ``reference_df``.

    Columns that are constant in ``reference_df`` become 0. They are detected by comparing min and max, since
    merging the partial variances of a constant may not give exactly 0.
    """
    stats = reference_df.agg(
        *(
            F.struct(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_samp(col)))
            for col in columns
        )
    ).first()
    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(columns, stats)
    ]
    return F.array(*z_scores)
