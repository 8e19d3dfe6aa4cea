"""Catalog rating estimation for unrated titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    log1p,
    when,
    year,
    zeroifnull,
)

from marquee.functions.media import TV, is_movie_or_show
from marquee.functions.text import distinct_names
from marquee.models.regression import clamp, assign_split, with_prediction
from marquee.operators.joins import lookup_join
from marquee.snapshot.titles import get_latest_titles

RATING_SCALE = (1.0, 10.0)
RATING_MIDPOINT = sum(RATING_SCALE) / 2

# Vote counts at which the feed's score gets a confidence weight of 0.5. The model blends between them.
VOTE_CONFIDENCE_PRIORS = (3, 30)

# Shrinks each genre's effect toward zero, as if it had this many extra titles with a zero residual.
GENRE_PRIOR_TITLES = 10


def _features() -> list[Column]:
    score = col("tmdb_vote_average")
    vote_count = col("tmdb_vote_count").cast("double")
    valid_votes = when(score.isNotNull() & (vote_count > 0), vote_count)
    confidence_weights = [
        valid_votes / (valid_votes + prior) for prior in VOTE_CONFIDENCE_PRIORS
    ]
    return [
        *confidence_weights,
        *(weight * (score - RATING_MIDPOINT) for weight in confidence_weights),
        log1p(valid_votes),
        log1p("popularity"),
        col("media_type") == TV,
        clamp(year("snapshot_date").cast("double") - col("release_year"), 0.0, 75.0),
    ]


def _compute_genre_effects(predictions: DataFrame) -> DataFrame:
    """Return each non-training title's `effect`: the average of its genres' smoothed mean training residuals."""
    title_genres = predictions.withColumn(
        "genre", explode(distinct_names(col("genres")))
    )
    residual_sum = F.sum(col("imdb_rating") - col("prediction"))
    effects = (
        title_genres.filter("subset = 'training'")
        .groupBy("genre")
        .agg((residual_sum / (count("*") + GENRE_PRIOR_TITLES)).alias("effect"))
    )
    scored = lookup_join(
        title_genres.filter("subset != 'training'"), effects, ["genre"], "inner"
    )
    return scored.groupBy("tmdb_id").agg(avg("effect").alias("effect"))


def estimate_ratings(snapshots: DataFrame) -> DataFrame:
    """Estimate ratings for unrated movies and shows, and for a 20% holdout of rated ones for evaluation.

    The estimate is a linear model's prediction from the feed's score and the metadata, plus the mean genre effect.
    """
    titles = (
        get_latest_titles(snapshots)
        .filter(is_movie_or_show())
        .withColumn("subset", assign_split("imdb_rating"))
    )
    is_training = col("subset") == "training"
    keep_cols = ["tmdb_id", "subset", "imdb_rating"]
    label = when(is_training, col("imdb_rating"))
    predictions = with_prediction(
        titles,
        [*keep_cols, "genres"],
        _features(),
        label,
        "gaussian",
        untrained=RATING_MIDPOINT,
    )
    estimate = clamp(col("prediction") + zeroifnull("effect"), *RATING_SCALE).alias(
        "estimated_rating"
    )
    return (
        predictions.filter(~is_training)
        .join(_compute_genre_effects(predictions), "tmdb_id", "left")
        .select(*keep_cols, estimate)
    )
