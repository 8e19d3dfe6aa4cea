"""Build the current typed catalog and derive genre rankings and trending reach from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, lit, when

from marquee.functions.dates import release_decade
from marquee.functions.ordering import order_by_rating
from marquee.functions.scoring import weighted_rating
from marquee.functions.text import distinct_names, parse_unsigned_int
from marquee.operators.joins import lookup_join
from marquee.operators.latest import latest_per_key
from marquee.operators.ranking import top_per_group
from marquee.schemas import BASICS_FIELDS, RATED_CATALOG
from marquee.scratch import materialize

GENRE_SEPARATOR = ","

# Weight of the Bayesian prior: a title is scored as if it had this many extra votes at its genre's rating.
PRIOR_VOTES = 1_000


def rated_catalog(basics_log_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return one typed row per title in the latest catalog load, left-joined to `ratings_df`."""
    latest_load_ts = basics_log_df.agg(F.max("ingested_at")).scalar()
    latest_load_df = basics_log_df.filter(
        (col("ingested_at") == latest_load_ts) & col("tconst").isNotNull()
    )
    numeric_cols = {
        name: parse_unsigned_int(col(name))
        for name in ("start_year", "end_year", "runtime_minutes")
    }
    is_adult = when(col("is_adult").isin("0", "1"), col("is_adult") == "1")
    return (
        latest_per_key(latest_load_df, ["tconst"], ["source", *BASICS_FIELDS])
        .withColumns({**numeric_cols, "is_adult": is_adult})
        .join(ratings_df, "tconst", "left")
        .select(*RATED_CATALOG.columns)
    )


def rank_titles_by_genre(
    catalog_df: DataFrame, count: int = 10, prior_votes: int = PRIOR_VOTES
) -> DataFrame:
    """Return the top `count` titles per genre by Bayesian average, using the genre's rating as the prior."""
    rating = col("imdb_rating")
    votes = col("imdb_vote_count").cast("double")
    title_cols = ["tconst", "primary_title", "imdb_rating", "imdb_vote_count"]
    rated_df = materialize(
        catalog_df.filter(rating.isNotNull() & (votes > 0)).select(
            *title_cols, "genres"
        ),
        "voted",
    )
    exploded_df = rated_df.withColumn(
        "genre", explode(distinct_names(col("genres"), GENRE_SEPARATOR))
    )
    genre_ratings_df = materialize(
        exploded_df.groupBy("genre").agg(weighted_rating().alias("genre_rating")),
        "genres",
    )
    score = (votes * rating + prior_votes * col("genre_rating")) / (votes + prior_votes)
    scored_df = lookup_join(exploded_df, genre_ratings_df, ["genre"]).withColumn(
        "score", score
    )
    top_titles_df = top_per_group(
        scored_df, ["genre"], order_by_rating("score", "tconst"), count
    )
    return top_titles_df.select("genre", "rank", *title_cols, "genre_rating", "score")


def compute_trending_reach(catalog_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Compute the share of titles that ever trended and their average rating against the rest, by type and decade."""
    trending_ids_df = (
        snapshots_df.select(col("imdb_id").alias("tconst"))
        .distinct()
        .withColumn("seen", lit(True))
    )
    has_trended = col("seen").isNotNull()
    rating = col("imdb_rating")
    return (
        catalog_df.filter(col("start_year").isNotNull())
        .join(trending_ids_df, "tconst", "left")
        .groupBy(
            "title_type", release_decade(col("start_year")).alias("release_decade")
        )
        .agg(
            F.count("*").alias("title_count"),
            count_if(has_trended).alias("trended_count"),
            (count_if(has_trended) / F.count("*")).alias("trended_share"),
            avg(when(has_trended, rating)).alias("trended_rating"),
            avg(when(~has_trended, rating)).alias("other_rating"),
        )
    )
