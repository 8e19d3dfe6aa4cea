"""Tests for the models: holdout accuracy, data leakage, and agreement with dense linear algebra solutions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from marquee.models import launches, next_day, overviews, queries, ratings, tags
from marquee.operators.calendar import collect_dates
from marquee.schemas import TRENDING_LOG
from marquee.sources.datasets import read_history
from marquee.trends.sql import LATEST_TITLE_ROWS
from tests.rows import at, make_title_history, day, history, make_trending_record, title
from tests.support import connect_duckdb, make_df, stage_totals, values


def to_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


@pytest.fixture(scope="module")
def archive(spark, sample_dir):
    return read_history(spark, sample_dir)


@pytest.fixture(scope="module")
def up_to_cutoff(archive):
    """Return the first scored date and the archive with later rows filtered and perturbed, for leakage checks."""
    cutoff = collect_dates(archive)[-next_day.NUM_SCORED_DATES]
    is_after_cutoff = col("snapshot_date") > cutoff
    perturbed_popularity = when(is_after_cutoff, 1000 / col("popularity")).otherwise(
        col("popularity")
    )
    return cutoff, archive.where(
        ~is_after_cutoff | (col("popularity") > 30)
    ).withColumn("popularity", perturbed_popularity)


def test_forecast_beats_naive_baseline_without_future_leakage(
    spark, sample_dir, up_to_cutoff
):
    result = to_pandas(
        queries.forecast_next_day_popularity(spark, sample_dir),
        "snapshot_date",
        "tmdb_id",
    )
    log_labelled = np.log(result[result.actual_popularity > 0])
    mae = (
        (log_labelled.predicted_popularity - log_labelled.actual_popularity)
        .abs()
        .mean()
    )
    baseline_mae = (
        (log_labelled.popularity - log_labelled.actual_popularity).abs().mean()
    )
    assert (result.predicted_popularity > 0).all()
    assert len(log_labelled) >= 500
    assert mae <= 0.85 * baseline_mae

    cutoff, perturbed_df = up_to_cutoff
    perturbed_result = to_pandas(
        next_day.forecast_popularity(perturbed_df), "snapshot_date", "tmdb_id"
    )
    assert np.allclose(
        perturbed_result.loc[cutoff].predicted_popularity,
        result.loc[cutoff].predicted_popularity,
    )


def test_exit_model_meets_auc_and_brier_thresholds_without_future_leakage(
    spark, sample_dir, up_to_cutoff
):
    result = to_pandas(
        queries.predict_chart_exit(spark, sample_dir), "snapshot_date", "tmdb_id"
    )
    labelled = result.dropna()
    probabilities = labelled.exit_probability.to_numpy()
    exited = labelled.exited.to_numpy(bool)
    assert result.exit_probability.between(0, 1).all()
    assert (probabilities[exited, None] > probabilities[~exited]).mean() >= 0.8
    assert ((probabilities - exited) ** 2).mean() <= 0.9 * exited.var()

    cutoff, perturbed_df = up_to_cutoff
    perturbed_result = to_pandas(
        next_day.predict_exit_probabilities(perturbed_df), "snapshot_date", "tmdb_id"
    )
    assert np.allclose(
        perturbed_result.loc[cutoff].exit_probability,
        result.loc[cutoff].exit_probability,
    )


def test_labels_are_null_when_next_day_has_no_rows(spark):
    history_df = history(
        spark,
        make_title_history(1, [5.0, None, ..., 7.0])
        + make_title_history(2, [0.0, ..., ..., 2.0]),
    )
    assert values(
        next_day.predict_exit_probabilities(history_df),
        "tmdb_id",
        "snapshot_date",
        "exited",
    ) == [
        (1, day(0), False),
        (1, day(1), None),
        (1, day(3), None),
        (2, day(0), True),
        (2, day(3), None),
    ]
    forecasts = values(
        next_day.forecast_popularity(history_df),
        "predicted_popularity",
        "actual_popularity",
    )
    assert forecasts == [(2.0, None), (5.0, None), (7.0, None)]


def test_rating_estimates_beat_mean_baseline_without_holdout_leakage(
    spark, sample_dir, archive
):
    result = to_pandas(queries.estimate_missing_ratings(spark, sample_dir), "tmdb_id")
    holdout = result[result.subset == "holdout"]
    assert len(holdout) >= 50 and (holdout.index % 5 == 0).all()
    assert result[result.subset == "missing"].imdb_rating.isna().all()
    assert result.estimated_rating.between(1, 10).all()
    rmse = np.sqrt(((holdout.estimated_rating - holdout.imdb_rating) ** 2).mean())
    assert rmse <= 0.85 * holdout.imdb_rating.std(ddof=0)

    perturbed_df = archive.withColumn(
        "imdb_rating", expr("if(tmdb_id % 5 = 0, 11 - imdb_rating, imdb_rating)")
    )
    perturbed_result = to_pandas(ratings.estimate_ratings(perturbed_df), "tmdb_id")
    assert np.allclose(perturbed_result.estimated_rating, result.estimated_rating)


def test_title_with_null_features_gets_training_mean(spark):
    null_features_row = title(3, genres=None, popularity=None, release_year=None)
    history_df = history(
        spark, [title(1, imdb_rating=6.0), title(2, imdb_rating=8.0), null_features_row]
    )
    assert values(ratings.estimate_ratings(history_df)) == [
        (3, "missing", None, pytest.approx(7.0))
    ]


def test_rating_model_learns_from_tmdb_score_with_thirty_training_rows(spark):
    def make_scored_title(tmdb_id, score, **fields):
        return title(tmdb_id, tmdb_vote_average=score, tmdb_vote_count=500, **fields)

    rated = [
        make_scored_title(5 * i + 1, 2 + i / 4, imdb_rating=2 + i / 4)
        for i in range(30)
    ]
    estimates_df = ratings.estimate_ratings(
        history(spark, [*rated, make_scored_title(2, 3.0), make_scored_title(3, 9.0)])
    )
    assert values(estimates_df, "estimated_rating") == pytest.approx(
        [3.0, 9.0], abs=0.2
    )


def test_rating_model_fits_separate_effect_per_genre(spark):
    rated = [
        title(5 * i + 1, genres=f"Genre {i}", imdb_rating=1 + i / 12)
        for i in range(100)
    ]
    unrated = [title(5 * i + 2, genres=f"Genre {i}") for i in range(100)]
    estimates = to_pandas(
        ratings.estimate_ratings(history(spark, rated + unrated)), "tmdb_id"
    ).estimated_rating
    assert (np.diff(estimates) > 1e-3).all()


def test_genre_predictions_beat_majority_class_baseline(spark, sample_dir):
    result = to_pandas(
        queries.predict_genre_from_overview(spark, sample_dir), "tmdb_id"
    )
    holdout = result[result.subset == "holdout"]
    assert len(holdout) >= 50 and result.predicted_genre_id.notna().all()
    accuracy = (holdout.predicted_genre_id == holdout.genre_id).mean()
    assert accuracy >= holdout.genre_id.value_counts(normalize=True).max() + 0.15


def test_genre_predictions_use_full_latest_overview_case_insensitively(spark):
    rows = [
        make_trending_record(1, overview="ghost house", genre_ids="[27, 35]"),
        make_trending_record(2, overview="wedding party", genre_ids="[35]"),
        make_trending_record(3, overview="wedding cake", genre_ids="[35]"),
        make_trending_record(4, at(0), overview="wedding"),
        make_trending_record(4, at(1), overview="filler " * 5_000 + "GHOST!"),
        make_trending_record(4, at(2), overview=""),
        make_trending_record(5, overview="...", genre_ids="[99]"),
        make_trending_record(0, overview="ghost"),
    ]
    predictions = values(overviews.predict_genres(make_df(spark, TRENDING_LOG, rows)))
    assert predictions == [(4, "missing", None, 27), (5, "holdout", 99, 35)]


def test_rare_words_are_retained_in_large_vocabulary(spark):
    common_words = " ".join(f"w{i}" for i in range(66_000))
    rows = [
        make_trending_record(1, overview=f"{common_words} ghost", genre_ids="[27]"),
        make_trending_record(2, overview=f"{common_words} wedding", genre_ids="[35]"),
        make_trending_record(3, overview="ghost"),
        make_trending_record(4, overview="wedding"),
    ]
    predictions_df = overviews.predict_genres(make_df(spark, TRENDING_LOG, rows))
    assert values(predictions_df, "tmdb_id", "predicted_genre_id") == [(3, 27), (4, 35)]

    documents = [common_words] * 3 + ["ghost", "wedding"] * 2
    titles_df = spark.createDataFrame(
        list(enumerate(documents)), "tmdb_id bigint, overview string"
    )
    assert {"ghost", "wedding"} < set(
        values(overviews.find_themes(titles_df, 3)[1], "keywords")
    )


def test_themes_separate_two_distinct_topics(spark):
    samples = [("The ghost haunts a manor", 30.0), ("The crew robs a vault", 10.0)] * 6
    rows = [
        make_trending_record(n, overview=f"{text} {n}", popularity=p)
        for n, (text, p) in enumerate(samples, 1)
    ]
    trending_df = make_df(
        spark,
        TRENDING_LOG,
        [*rows, make_trending_record(50, overview=None, popularity=60.0)],
    )
    shares_df = overviews.compute_theme_shares(trending_df, themes=2)
    assert values(shares_df, "keywords", "title_count", "popularity_share") == [
        (None, 1, 0.2),
        ("crew, robs, vault", 6, 0.2),
        ("ghost, haunts, manor", 6, 0.6),
    ]


def make_overviews(spark, count, words_per_overview):
    """Generate synthetic overviews from a 300-word vocabulary."""
    rng = random.Random(6)
    documents = [
        " ".join(
            f"w{word_id}" for word_id in rng.sample(range(300), words_per_overview)
        )
        for _ in range(count)
    ]
    return spark.createDataFrame(
        list(enumerate(documents)), "tmdb_id bigint, overview string"
    )


def test_find_themes_shuffles_fewer_rows_than_total_word_count(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with stage_totals(spark, "shuffleWriteRecords") as shuffle_records:
        assert (
            overviews.find_themes(make_overviews(spark, 1_000, 100), 4)[0].count()
            == 1_000
        )
    assert 0 < max(shuffle_records) < 1_000 * 100 / 2


def test_themes_are_independent_of_block_size(spark, monkeypatch):
    titles_df = make_overviews(spark, 100, 12)
    expected = [values(df) for df in overviews.find_themes(titles_df, 4)]
    monkeypatch.setattr(overviews, "BLOCK_WORDS", 10)
    assert [values(df) for df in overviews.find_themes(titles_df, 4)] == expected


@pytest.mark.parametrize(
    "stories",
    [[], [None, "", "ghost", "wedding"]],
    ids=["no titles", "no telling words"],
)
def test_find_themes_returns_empty_without_shared_words(spark, stories):
    titles_df = spark.createDataFrame(
        list(enumerate(stories)), "tmdb_id bigint, overview string"
    )
    assert [values(df) for df in overviews.find_themes(titles_df)] == [[], []]


def test_theme_popularity_shares_sum_to_one_per_day(spark, sample_dir):
    result = to_pandas(
        queries.overview_themes(spark, sample_dir), "snapshot_date", "theme_id"
    )
    assert result.index.is_unique and result.keywords.nunique() >= 10
    assert np.allclose(result.groupby("snapshot_date").popularity_share.sum(), 1)


@pytest.fixture(scope="module")
def latest(sample_dir):
    return (
        connect_duckdb(sample_dir)
        .sql(LATEST_TITLE_ROWS)
        .df()
        .set_index("tmdb_id")
        .sort_index()
    )


def build_incidence_matrix(titles):
    """Build a title-by-tag incidence matrix, with 1 where the title has the tag and 0 elsewhere."""
    indicators = [
        {
            (tag_type, name.strip(" ")): 1.0
            for tag_type in ("genre", "network")
            for name in (row[f"{tag_type}s"] or "").split("|")
        }
        for _, row in titles.iterrows()
    ]
    incidence = pd.DataFrame(indicators, index=titles.index).fillna(0.0)
    return incidence[sorted(tag for tag in incidence.columns if tag[1])]


def test_rating_effects_match_dense_ridge_regression(spark, sample_dir, latest):
    shows = latest[(latest.media_type == "tv") & latest.imdb_rating.notna()]
    incidence = build_incidence_matrix(shows)
    rating = shows.imdb_rating.to_numpy()
    features = incidence.to_numpy()
    regularised_gram = features.T @ features + 5 * np.eye(features.shape[1])
    effects = np.linalg.solve(regularised_gram, features.T @ (rating - rating.mean()))

    result = to_pandas(
        queries.network_genre_rating_effects(spark, sample_dir), "tag_type", "tag"
    )
    assert list(result.index) == list(incidence.columns)
    assert list(result.title_count) == list(features.sum(axis=0))
    assert np.allclose(
        result.raw_rating, features.T @ rating / features.sum(axis=0), rtol=1e-12
    )
    assert np.allclose(
        result.adjusted_rating, rating.mean() + effects, rtol=1e-11, atol=0
    )


def test_pagerank_matches_dense_stationary_distribution(spark, sample_dir, latest):
    incidence = build_incidence_matrix(latest).loc[lambda pdf: pdf.sum(axis=1) > 0]
    current_titles = latest.loc[incidence.index].loc[
        lambda pdf: pdf.snapshot_date == latest.snapshot_date.max()
    ]
    teleport = (
        0.15 * incidence.index.isin(current_titles.popularity.nlargest(5).index) / 5
    )
    matrix = incidence.to_numpy()
    transition = (matrix / matrix.sum(axis=1, keepdims=True)) @ (
        matrix / matrix.sum(axis=0)
    ).T
    expected = np.linalg.solve(np.eye(len(transition)) - 0.85 * transition.T, teleport)

    result = to_pandas(queries.related_titles_walk(spark, sample_dir), "tmdb_id")
    assert list(result.index) == list(incidence.index)
    assert np.allclose(result.score, expected, rtol=1e-9, atol=1e-18)


def test_pagerank_treats_genre_and_network_with_same_name_as_distinct_tags(spark):
    earlier_rows = [title(2, -1, genres="A| A"), title(3, -1, networks="A")]
    scores = values(
        tags.personalized_pagerank(
            history(spark, [title(1, genres="A"), title(4), *earlier_rows])
        )
    )
    assert scores == [(1, pytest.approx(0.575)), (2, pytest.approx(0.425)), (3, 0.0)]
    assert (
        tags.personalized_pagerank(history(spark, [title(4), *earlier_rows])).collect()
        == []
    )


def test_launch_requires_seven_consecutive_days_of_positive_popularity_from_debut(
    spark,
):
    week = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    rows = [
        *make_title_history(1, week),
        *make_title_history(2, [*week, None], start=1),
        *make_title_history(3, [1.0, ..., *week], start=1),
        *make_title_history(4, [None, *week], start=1),
        *make_title_history(5, [*week[:6], 0.0], start=1),
    ]
    assert values(launches.extract_launch_weeks(history(spark, rows))) == [(2, week)]
    assert values(launches.cluster_launch_shapes(history(spark, rows))) == [(2, 0, 0.0)]


@pytest.fixture(scope="module")
def weeks(sample_dir):
    """Return launch-week popularity for the sample data, with one row per title and one column per day."""
    relation = connect_duckdb(sample_dir).sql("""
        SELECT tmdb_id, list(popularity ORDER BY snapshot_date)
        FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY tmdb_id) AS debut FROM title_history)
        WHERE debut > (SELECT min(snapshot_date) FROM title_history) AND snapshot_date < debut + 7
        GROUP BY tmdb_id HAVING count_if(popularity > 0) = 7 ORDER BY tmdb_id
    """)
    return pd.DataFrame(dict(relation.fetchall())).T


def test_comparable_launches_match_brute_force_nearest_neighbours(
    spark, sample_dir, weeks
):
    curves = np.log(weeks.to_numpy())
    distances = np.linalg.norm(curves[:, None] - curves, axis=2)
    np.fill_diagonal(distances, np.inf)
    result = to_pandas(
        queries.comparable_launches(spark, sample_dir), "tmdb_id", "rank"
    )
    assert np.allclose(result.distance, np.sort(distances)[:, :5].ravel())
    assert list(result.similar_id) == list(
        weeks.index[distances.argsort(kind="stable")[:, :5].ravel()]
    )


def test_shape_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, sample_dir, weeks
):
    shapes = weeks.div(weeks.sum(axis=1), axis=0)
    result = to_pandas(queries.launch_shape_clusters(spark, sample_dir), "tmdb_id")
    centroids = shapes.groupby(result.cluster_id).mean()
    squared_distances = ((shapes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(result.index) == list(weeks.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    assert np.allclose(
        result.squared_distance,
        squared_distances[np.arange(len(result)), result.cluster_id],
        atol=0,
    )
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (
        result.squared_distance.sum()
        <= 0.4 * ((shapes - shapes.mean()) ** 2).to_numpy().sum()
    )
