"""Shared helpers for the supervised models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, zeroifnull

from marquee.scratch import materialize_with_metrics

# One in this many labelled titles is held out of training, so that accuracy can be measured on every run.
HOLDOUT_MODULUS = 5

# Ridge penalty expressed as a number of rows: strong on tiny training sets, negligible on large ones.
PRIOR_ROWS = 0.5


def assign_split(label_col: str) -> Column:
    """Assign each title to the `missing` (null label), `holdout` or `training` split."""
    is_holdout = col("tmdb_id") % HOLDOUT_MODULUS == 0
    return (
        when(col(label_col).isNull(), "missing")
        .when(is_holdout, "holdout")
        .otherwise("training")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def with_prediction(
    df: DataFrame,
    keep_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    family: str,
    untrained: float,
) -> DataFrame:
    """Return `keep_cols` and the `prediction` of a linear (`gaussian`) or logistic (`binomial`) model.

    The model is fitted on all rows with a non-null `label`. Null features are treated as 0. If all labels are
    equal, the prediction is that label; if there are no labels, it falls back to `untrained`.
    """
    feature_cols = {
        f"_x{index}": zeroifnull(feature.cast("double"))
        for index, feature in enumerate(features)
    }
    features_df, label_stats = materialize_with_metrics(
        df.withColumns({**feature_cols, "label": label.cast("double")}).select(
            *keep_cols, *feature_cols, "label"
        ),
        "features",
        count=count("label"),
        mean=avg("label"),
        vary=F.min("label") < F.max("label"),
    )
    if not label_stats["vary"]:
        constant = label_stats["mean"] if label_stats["count"] else untrained
        return features_df.select(*keep_cols, lit(constant).alias("prediction"))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(features_df)
    estimator = GeneralizedLinearRegression(
        family=family, regParam=PRIOR_ROWS / label_stats["count"], tol=1e-3
    )
    return (
        estimator.fit(assembled_df.dropna(subset="label"))
        .transform(assembled_df)
        .select(*keep_cols, "prediction")
    )
