"""Record linkage: match feed entries to the catalog and cluster entries that share external ids."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from marquee.functions.media import MOVIE, TV, is_movie_or_show
from marquee.functions.text import comparable_name, is_non_empty
from marquee.operators.components import connected_components
from marquee.operators.edit_join import join_similar_names
from marquee.operators.joins import lookup_join
from marquee.scratch import materialize
from marquee.snapshot.titles import get_latest_titles

# Catalog title types that map to each of the feed's media types.
MOVIE_TYPES = ("movie", "tvMovie")
SHOW_TYPES = ("tvSeries", "tvMiniSeries")

CHARS_PER_EDIT = 5
MAX_YEAR_GAP = 1


def _unlinked_titles(snapshots_df: DataFrame) -> DataFrame:
    """Return the normalized name, media type and year of each movie or show that never had an external id."""
    ever_linked = bool_or(is_non_empty(col("imdb_id"))).over(
        Window.partitionBy("tmdb_id")
    )
    unlinked_df = snapshots_df.withColumn("linked", ever_linked).filter(~col("linked"))
    return (
        get_latest_titles(unlinked_df)
        .select(
            "tmdb_id",
            "media_type",
            "release_year",
            comparable_name(col("title")).alias("name"),
        )
        .filter(
            is_movie_or_show() & col("release_year").isNotNull() & (col("name") != "")
        )
    )


def _distinct_catalog_names(catalog_df: DataFrame) -> DataFrame:
    """Deduplicate the catalog by normalized name, media type and year, keeping the smallest `tconst`."""
    title_type = col("title_type")
    media_type = when(title_type.isin(*MOVIE_TYPES), MOVIE).when(
        title_type.isin(*SHOW_TYPES), TV
    )
    name_variants = array(
        comparable_name(col("primary_title")), comparable_name(col("original_title"))
    )
    return (
        catalog_df.withColumns(
            {"media_type": media_type, "year": col("start_year").cast("bigint")}
        )
        .dropna(subset=["media_type", "year"])
        .withColumn("name", explode(array_distinct(name_variants)))
        .filter(col("name") != "")
        .groupBy("name", "media_type", "year")
        .agg(F.min(struct("tconst", "imdb_rating")).alias("entry"))
    )


def match_by_name(snapshots_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Fuzzy-match each title without an external id to the closest catalog entry by name and year, if any.

    Both sides are deduplicated first, so titles with the same name, media type and year are compared only once.
    """
    titles_df = materialize(_unlinked_titles(snapshots_df), "unlinked")
    match_keys = ["name", "media_type", "release_year"]
    release_year = col("release_year").cast("bigint")
    candidate_years = explode(
        sequence(release_year - MAX_YEAR_GAP, release_year + MAX_YEAR_GAP)
    )
    probes_df = (
        titles_df.select(*match_keys).distinct().withColumn("year", candidate_years)
    )
    year_gap = F.abs(col("year") - release_year).cast("int").alias("year_gap")
    best_matches_df = (
        join_similar_names(
            probes_df,
            _distinct_catalog_names(catalog_df),
            ["media_type", "year"],
            CHARS_PER_EDIT,
        )
        .groupBy(*match_keys)
        .agg(F.min(struct("distance", year_gap, "entry")).alias("best"))
    )
    return lookup_join(titles_df, best_matches_df, match_keys, "inner").select(
        "tmdb_id",
        "best.entry.tconst",
        "best.distance",
        "best.year_gap",
        "best.entry.imdb_rating",
    )


def _find_component_roots(entries_df: DataFrame) -> DataFrame:
    """Return the connected component `root` of each `entry` that shares an `imdb_id` with another entry.

    Entries that share an id get an edge to the smallest of them (the anchor) instead of pairwise edges. Only
    entries with multiple anchors merge components, so ids shared by many entries do not inflate the iterations.
    """
    shared_ids_df = (
        entries_df.groupBy("imdb_id")
        .agg(F.min("entry").alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = materialize(
        lookup_join(entries_df, shared_ids_df, ["imdb_id"], "inner").select(
            "entry", "anchor"
        ),
        "ties",
    )
    min_anchors_df = edges_df.groupBy("entry").agg(F.min("anchor").alias("node"))
    components_df = connected_components(
        lookup_join(edges_df, min_anchors_df, ["entry"]), "anchor", "node"
    )
    roots_df = lookup_join(min_anchors_df, components_df, ["node"])
    return roots_df.select("entry", coalesce("root", "node").alias("root"))


def build_identity_clusters(*source_dfs: DataFrame) -> DataFrame:
    """Cluster the movies and shows in `source_dfs` that share an external id, directly or transitively."""
    id_dfs = [
        df.filter(is_movie_or_show() & col("tmdb_id").isNotNull()).select(
            "tmdb_id", "media_type", nullif("imdb_id", lit("")).alias("imdb_id")
        )
        for df in source_dfs
    ]
    distinct_ids_df = materialize(
        reduce(DataFrame.unionByName, id_dfs).distinct(), "external-ids"
    )
    entries_df = distinct_ids_df.select(
        struct("tmdb_id", "media_type").alias("entry"), "imdb_id"
    )
    roots_df = _find_component_roots(entries_df)
    sizes_df = roots_df.groupBy("root").agg(count("*").alias("cluster_size"))
    clustered_df = lookup_join(
        entries_df.select("entry").distinct(), roots_df, ["entry"]
    )
    return lookup_join(
        clustered_df.withColumn("root", coalesce("root", "entry")), sizes_df, ["root"]
    ).select(
        "entry.media_type",
        "entry.tmdb_id",
        col("root.media_type").alias("root_media_type"),
        col("root.tmdb_id").alias("root_tmdb_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
