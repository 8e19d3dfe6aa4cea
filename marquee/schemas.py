"""Names, schemas and keys of every table the library reads or writes."""

from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition: columns with their Spark types, unique key and date partition column."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    date_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def only(self, *columns: str) -> "TableSpec":
        """Return a copy of this spec with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in columns})

    def without(self, *columns: str) -> "TableSpec":
        """Return a copy of this spec without the given columns."""
        return self.only(*(name for name in self.columns if name not in columns))


SNAPSHOT_KEY = ("snapshot_date", "tmdb_id")

# Landing tables: unparsed data captured by the fetchers.

FEED_PAGES = TableSpec(
    "feed_pages",
    {
        "pull_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "feed_media": "string",
        "feed_window": "string",
        "page_no": "int",
        "body": "string",
    },
)
DETAIL_RESPONSES = TableSpec(
    "detail_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "request_path": "string",
        "http_status": "int",
        "body": "string",
    },
)
BASICS_DUMP = TableSpec("basics_dump", {"dump_date": "date", "line_text": "string"})
RATINGS_DUMP = TableSpec("ratings_dump", BASICS_DUMP.columns)

# Raw (bronze) logs: append-only, with no unique key. Each row records its ingestion time and source.

LINEAGE = {"ingested_at": "timestamp_ntz", "source": "string"}
FEED_POSITION = {"pull_id": "bigint", "record_no": "int"}

BASICS_FIELDS = {
    "tconst": "string",
    "title_type": "string",
    "primary_title": "string",
    "original_title": "string",
    "is_adult": "string",
    "start_year": "string",
    "end_year": "string",
    "runtime_minutes": "string",
    "genres": "string",
}
RATINGS_FIELDS = {"tconst": "string", "average_rating": "double", "num_votes": "int"}

TRENDING_LOG = TableSpec(
    "trending_log",
    {
        **LINEAGE,
        "media_type": "string",
        "tmdb_id": "bigint",
        "title": "string",
        "original_title": "string",
        "overview": "string",
        "popularity": "double",
        "vote_average": "double",
        "vote_count": "int",
        "release_date": "string",
        "genre_ids": "string",
        "raw_json": "string",
    },
)
DETAILS_LOG = TableSpec(
    "details_log",
    {
        **LINEAGE,
        "media_type": "string",
        "tmdb_id": "bigint",
        "imdb_id": "string",
        "runtime": "int",
        "revenue": "bigint",
        "budget": "bigint",
        "genres": "string",
        "networks": "string",
        "raw_json": "string",
    },
)
BASICS_LOG = TableSpec("basics_log", {**LINEAGE, **BASICS_FIELDS})
RATINGS_LOG = TableSpec("ratings_log", {**LINEAGE, **RATINGS_FIELDS})


def ingest_partitioned_spec(name: str, columns: dict[str, str]) -> TableSpec:
    """Build the spec for a table that is partitioned by ingestion date and has no unique key."""
    return TableSpec(
        name, {**columns, "ingest_date": "date"}, date_column="ingest_date"
    )


RAW_TRENDING = ingest_partitioned_spec(
    "raw_trending", {**FEED_POSITION, **TRENDING_LOG.columns}
)
RAW_DETAILS = ingest_partitioned_spec(
    "raw_details", {**FEED_POSITION, **DETAILS_LOG.columns}
)
RAW_BASICS = ingest_partitioned_spec("raw_basics", BASICS_LOG.columns)
RAW_RATINGS = ingest_partitioned_spec("raw_ratings", RATINGS_LOG.columns)
RAW_TABLES = (RAW_TRENDING, RAW_DETAILS, RAW_BASICS, RAW_RATINGS)

# Quarantine tables: landed data that failed to load, with the failure reason.

FAILED_PULLS = TableSpec(
    "failed_pulls",
    {"pull_date": "date", "pull_id": "bigint", "page_no": "int", "reason": "string"},
    date_column="pull_date",
)
FAILED_LOOKUPS = TableSpec(
    "failed_lookups",
    {
        "pull_date": "date",
        "request_path": "string",
        "reason": "string",
        "http_status": "int",
        "skipped_records": "bigint",
    },
    date_column="pull_date",
)
REJECTED_BASICS = TableSpec(
    "rejected_basics",
    {**BASICS_DUMP.columns, "reason": "string"},
    date_column="dump_date",
)
REJECTED_RATINGS = TableSpec(
    "rejected_ratings", REJECTED_BASICS.columns, date_column="dump_date"
)
MALFORMED_LINES = TableSpec(
    "torn_lines",
    {
        "landed_date": "date",
        "landed_as": "string",
        "line_text": "string",
        "reason": "string",
    },
    date_column="landed_date",
)

# The daily (silver) snapshot and the five (gold) metric tables.


def _snapshot_partitioned_spec(
    name: str, key: tuple[str, ...], columns: dict[str, str]
) -> TableSpec:
    return TableSpec(
        name,
        {"snapshot_date": "date", **columns},
        ("snapshot_date", *key),
        "snapshot_date",
    )


SNAPSHOT = _snapshot_partitioned_spec(
    "silver_titles",
    ("tmdb_id",),
    {
        "media_type": "string",
        "tmdb_id": "bigint",
        "imdb_id": "string",
        "title": "string",
        "release_year": "int",
        "runtime_minutes": "int",
        "genres": "string",
        "networks": "string",
        "popularity": "double",
        "tmdb_vote_average": "double",
        "tmdb_vote_count": "int",
        "imdb_rating": "double",
        "imdb_vote_count": "int",
        "revenue": "bigint",
        "budget": "bigint",
    },
)
TITLE_HISTORY = TableSpec("title_history", SNAPSHOT.columns, SNAPSHOT_KEY)
TITLE_OVERVIEWS = TableSpec(
    "title_overviews", {"tmdb_id": "bigint", "full_overview": "string"}, ("tmdb_id",)
)

TRENDING_TRACKER = _snapshot_partitioned_spec(
    "trending_tracker",
    ("tmdb_id",),
    {
        "tmdb_id": "bigint",
        "title": "string",
        "media_type": "string",
        "popularity": "double",
        "popularity_change": "double",
        "trend_direction": "string",
    },
)
GENRE_PERFORMANCE = _snapshot_partitioned_spec(
    "genre_performance",
    ("genre",),
    {
        "genre": "string",
        "title_count": "bigint",
        "weighted_imdb_rating": "double",
        "avg_popularity": "double",
    },
)
NETWORK_SCORECARD = _snapshot_partitioned_spec(
    "network_scorecard",
    ("network",),
    {
        "network": "string",
        "title_count": "bigint",
        "avg_imdb_rating": "double",
        "avg_popularity": "double",
    },
)
CONTENT_VELOCITY = _snapshot_partitioned_spec(
    "content_velocity",
    ("tmdb_id",),
    {
        "tmdb_id": "bigint",
        "title": "string",
        "media_type": "string",
        "velocity_score": "double",
        "velocity_label": "string",
    },
)
CATALOG_ENGAGEMENT = _snapshot_partitioned_spec(
    "catalog_engagement",
    ("release_decade", "media_type"),
    {
        "release_decade": "int",
        "media_type": "string",
        "title_count": "bigint",
        "avg_popularity": "double",
        "avg_imdb_rating": "double",
    },
)
METRIC_TABLES = (
    TRENDING_TRACKER,
    GENRE_PERFORMANCE,
    NETWORK_SCORECARD,
    CONTENT_VELOCITY,
    CATALOG_ENGAGEMENT,
)

# Current-state tables: one row per catalog title.

CURRENT_RATINGS = TableSpec(
    "current_ratings",
    {
        "tconst": "string",
        "imdb_rating": "double",
        "imdb_vote_count": "int",
        "rated_at": "timestamp_ntz",
        "first_seen_at": "timestamp_ntz",
    },
    ("tconst",),
)
RATED_CATALOG = TableSpec(
    "rated_catalog",
    {
        **BASICS_FIELDS,
        "is_adult": "boolean",
        "start_year": "int",
        "end_year": "int",
        "runtime_minutes": "int",
        "imdb_rating": "double",
        "imdb_vote_count": "int",
    },
    ("tconst",),
)
