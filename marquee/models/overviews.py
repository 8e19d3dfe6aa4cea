"""Genre classification and theme clustering for plot overviews, using a binary bag-of-words representation.

The genre model is a table with one row per word and genre, joined to the tokens. The theme centroids are a table
with one row per word, replicated to the title blocks that use the word. Neither limits the vocabulary size.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    log,
    log1p,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from marquee.functions.json_fields import parse_list
from marquee.functions.text import first_non_empty
from marquee.models import theme_blocks
from marquee.models.regression import assign_split
from marquee.models.theme_blocks import NO_THEME
from marquee.operators.joins import lookup_join
from marquee.operators.latest import latest_per_key
from marquee.operators.ranking import top_per_group
from marquee.scratch import IterationCheckpointer, materialize, materialize_with_metrics
from marquee.snapshot.titles import BY_RECORD_TEXT, get_daily_trending

WORD = r"[\p{L}\p{M}\p{N}]+"

SMOOTHING = 0.3

# Document frequency bounds for the theme vocabulary: the minimum count and maximum share of overviews.
MIN_THEME_TITLES = 2
MAX_THEME_SHARE = 0.5
# Convergence tolerance: stop when an iteration's relative gain in total cosine similarity does not exceed this.
MIN_THEME_GAIN = 0.005
KEYWORDS = 5

# Approximate maximum number of words in a block of titles. Each task processes one block at a time.
BLOCK_WORDS = 2_000_000

_ENCODED = "block bigint, tmdb_id bigint, places array<int>, content bigint"
_SUMMED = (
    "block bigint, word string, rarity double, sums array<double>, closeness double"
)


def _tokenize(overview: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(overview), lit(WORD), 0)).alias(
        "words"
    )


def _argmax(value_col: str, score: Column) -> Column:
    """Aggregate to the `value_col` value with the highest score, breaking ties by the smallest value."""
    return min_by(value_col, struct(-score, value_col))


def get_latest_overviews(trending: DataFrame) -> DataFrame:
    """Return each title's latest `overview` and its primary `genre_id`, if any."""
    valid_df = trending.filter((col("overview") != "") & (col("tmdb_id") != 0))
    return latest_per_key(
        valid_df, ["tmdb_id"], ["ingested_at", *BY_RECORD_TEXT]
    ).select(
        "tmdb_id",
        get(parse_list(col("genre_ids"), "int"), 0).alias("genre_id"),
        "overview",
    )


def predict_genres(trending: DataFrame) -> DataFrame:
    """Predict the primary genre with naive Bayes for unlabelled titles and a 20% holdout of labelled ones.

    Each title gets the most probable genre that shares a word with it, falling back to the most frequent genre.
    """
    overviews = get_latest_overviews(trending).withColumn(
        "subset", assign_split("genre_id")
    )
    titles = materialize(
        overviews.select("tmdb_id", "subset", "genre_id", _tokenize(col("overview"))),
        "overviews",
    )
    training_df = titles.filter("subset = 'training'")
    scoring_df = titles.filter("subset != 'training'")
    training_words = training_df.select(explode("words").alias("word"), "genre_id")
    word_counts = materialize(
        training_words.groupBy("word", "genre_id").count(), "genre-words"
    )
    genres, metrics = materialize_with_metrics(
        training_df.groupBy("genre_id").agg(
            count("*").alias("titles"), F.sum(size("words")).alias("length")
        ),
        "genres",
        commonest=_argmax("genre_id", col("titles")),
    )
    vocab = word_counts.select("word").distinct()
    unseen_log_prob = log(SMOOTHING / (col("length") + SMOOTHING * vocab.count()))

    words = scoring_df.select("tmdb_id", explode("words").alias("word"))
    in_vocab = (
        lookup_join(words, vocab, ["word"], "left_semi")
        .groupBy("tmdb_id")
        .agg(count("*").alias("known"))
    )
    candidates = (
        lookup_join(words, word_counts, ["word"], "inner")
        .groupBy("tmdb_id", "genre_id")
        .agg(F.sum(log1p(col("count") / SMOOTHING)).alias("gain"))
    )
    log_posterior = F.round(
        log("titles") + col("known") * unseen_log_prob + col("gain"), 9
    )
    best_genres = (
        lookup_join(candidates, genres, ["genre_id"], "inner")
        .join(in_vocab, "tmdb_id")
        .groupBy("tmdb_id")
        .agg(_argmax("genre_id", log_posterior).alias("likeliest"))
    )
    prediction = coalesce("likeliest", lit(metrics["commonest"]).cast("int")).alias(
        "predicted_genre_id"
    )
    return scoring_df.join(best_genres, "tmdb_id", "left").select(
        "tmdb_id", "subset", "genre_id", prediction
    )


def _apply_per_block(
    titles: DataFrame, words: DataFrame, step: Callable, schema: str
) -> DataFrame:
    """Cogroup each `block` of titles with the `words` rows that list it in `blocks`, and apply `step` to each group."""
    block_words = words.withColumn("block", explode("blocks")).drop("blocks")
    return (
        titles.groupBy("block")
        .cogroup(block_words.groupBy("block"))
        .applyInArrow(step, schema)
    )


def _encode_titles(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the titles hashed into blocks with their words index-encoded, and the vocabulary with IDF (`rarity`)."""
    tokenized = titles.select(col("tmdb_id").cast("bigint"), _tokenize(col("overview")))
    tokenized, metrics = materialize_with_metrics(
        tokenized,
        "overviews",
        titles=count("words"),
        words=zeroifnull(F.sum(array_size("words"))),
    )
    num_blocks = max(
        math.ceil(metrics["words"] / BLOCK_WORDS),
        titles.sparkSession.sparkContext.defaultParallelism,
    )
    blocked = tokenized.filter(size("words") > 0).withColumn(
        "block", pmod(xxhash64("tmdb_id"), lit(num_blocks))
    )
    doc_freqs = (
        blocked.repartition("block")
        .select("block", explode("words").alias("word"))
        .groupBy("word", "block")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("count"), collect_list("block").alias("blocks"))
        .filter(
            col("count").between(MIN_THEME_TITLES, MAX_THEME_SHARE * metrics["titles"])
        )
    )
    idf = log((metrics["titles"] + 1) / (col("count") + 1)).alias("rarity")
    vocab = materialize(doc_freqs.select("word", "blocks", idf), "telling-words")
    encoded = _apply_per_block(
        blocked,
        vocab.withColumn("hash", xxhash64("word")),
        theme_blocks.encode,
        _ENCODED,
    )
    return materialize(encoded, "encoded-overviews"), vocab


def _select_seed_titles(encoded: DataFrame, themes: int) -> dict[int, int]:
    """Select one seed title per theme by content hash, so that no two seeds have the same words."""
    seeds = (
        encoded.groupBy("content").agg(F.min("tmdb_id")).orderBy("content").take(themes)
    )
    return {tmdb_id: theme_id for theme_id, (_, tmdb_id) in enumerate(seeds)}


def _extract_keywords(centroids: DataFrame) -> DataFrame:
    """Return, for each theme, the words whose centroid weight most exceeds their mean weight across all themes."""
    num_themes = max(centroids.select("theme_id").distinct().count(), 2)
    excess_weight = (
        col("weight") - F.sum("weight").over(Window.partitionBy("word")) / num_themes
    )
    distinctive_words = centroids.withColumn("lead", F.round(excess_weight, 12)).filter(
        "lead > 0"
    )
    return (
        top_per_group(distinctive_words, ["theme_id"], [desc("lead"), "word"], KEYWORDS)
        .groupBy("theme_id")
        .agg(array_join(sort_array(collect_list("word")), ", ").alias("keywords"))
    )


def find_themes(titles: DataFrame, themes: int = 20) -> tuple[DataFrame, DataFrame]:
    """Cluster titles by `overview` and return each title's `theme_id` and each theme's `keywords`.

    Uses spherical k-means on TF-IDF weights and ignores genres. A title is assigned only if it shares a vocabulary
    word with a theme. Each iteration shuffles one row per title and per (word, block), never one per word occurrence.
    """
    encoded, vocab = _encode_titles(titles)
    documents = encoded.filter(col("tmdb_id").isNotNull()).drop("content")
    checkpointer = IterationCheckpointer(titles.sparkSession, "themes")
    sums = [col("sums")[theme_id] for theme_id in range(themes)]

    def update_centroids(
        words: DataFrame, step: Callable
    ) -> tuple[DataFrame, list[float], float]:
        totals = (
            _apply_per_block(documents, words, step, _SUMMED)
            .groupBy("word")
            .agg(
                collect_list("block").alias("blocks"),
                F.max("rarity").alias("rarity"),
                array(*map(F.sum, sums)).alias("sums"),
                F.sum("closeness").alias("closeness"),
            )
        )
        checkpointed, metrics = checkpointer.store(
            totals,
            lengths=array(*(sqrt(F.sum(total * total)) for total in sums)),
            closeness=zeroifnull(F.sum("closeness")),
        )
        return (
            checkpointed.drop("closeness"),
            list(metrics["lengths"]),
            metrics["closeness"],
        )

    init_step = partial(
        theme_blocks.sum_seeds, _select_seed_titles(encoded, themes), themes
    )
    centroids, norms, similarity = update_centroids(vocab, init_step)
    while True:
        new_centroids, new_norms, new_similarity = update_centroids(
            centroids, partial(theme_blocks.sum_nearest, norms)
        )
        if new_similarity <= similarity * (1 + MIN_THEME_GAIN):
            break
        centroids = new_centroids
        norms = new_norms
        similarity = new_similarity

    labels = _apply_per_block(
        documents,
        centroids,
        partial(theme_blocks.assign, norms),
        "tmdb_id bigint, theme_id int",
    )
    theme_words = centroids.select(
        "word", posexplode("sums").alias("theme_id", "total")
    ).filter("total > 0")
    norm = get(lit(norms).cast("array<double>"), "theme_id")
    return labels, _extract_keywords(
        theme_words.select("theme_id", "word", (col("total") / norm).alias("weight"))
    )


def compute_theme_shares(
    trending: DataFrame, plots: DataFrame | None = None, themes: int = 20
) -> DataFrame:
    """Compute each theme's daily title count and popularity share. Titles without a theme are counted under -1.

    A title's `full_overview` in `plots` takes precedence over the feed's short overview. Titles in `plots` that
    never trended are also included in the clustering.
    """
    titles = get_latest_overviews(trending)
    if plots is not None:
        overview = first_non_empty(col("full_overview"), col("overview"))
        titles = titles.join(plots, "tmdb_id", "full").withColumn("overview", overview)
    labels, keywords = find_themes(titles, themes)
    daily_total = F.sum("total_popularity").over(Window.partitionBy("snapshot_date"))
    return (
        get_daily_trending(trending)
        .join(labels, "tmdb_id", "left")
        .groupBy("snapshot_date", coalesce("theme_id", lit(NO_THEME)).alias("theme_id"))
        .agg(
            count("*").alias("title_count"),
            F.sum("popularity").alias("total_popularity"),
        )
        .join(broadcast(keywords), "theme_id", "left")
        .select(
            "snapshot_date",
            "theme_id",
            "keywords",
            "title_count",
            "total_popularity",
            try_divide("total_popularity", daily_total).alias("popularity_share"),
        )
    )
