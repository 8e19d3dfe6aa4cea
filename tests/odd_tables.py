"""Generate a small dataset of edge cases: ties, nulls, duplicates, gaps and malformed text.

All data is synthetic, and the invalid JSON and dump lines are intentional. The date range spans a daylight
saving time transition in the test session's time zone.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from marquee import schemas
from tests.support import write_parquet

START_DATE = date(2024, 2, 24)
ABSENT = object()

IDS = [0, -3, 2**40, *range(1, 60)]
EXTERNAL_IDS = [None, "", "tt1", "tt2", "tt3", "tt4", "TT1", " tt1", "tt404"]
TITLES = [
    "Lumen",
    "lumen",
    " Lumen ",
    "",
    "NA",
    '"Qu',
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "😀",
    "￮",
]
POPULARITIES = [
    None,
    0.0,
    -0.0,
    -4.0,
    0.5,
    10.0,
    47.5,
    50.0,
    50.001,
    95.0,
    100.0,
    105.0,
    105.01,
    9e6,
]
MEDIA_TYPES = ["movie", "movie", "tv", "tv", "person", "TV", "unknown", "", None]
NAMES = [
    "Drama",
    "Drama",
    "Noir",
    "Noir",
    " Noir ",
    "noir",
    "",
    " ",
    "A|B",
    "\tTab",
    "😀",
    "￮",
    "x:y",
]
RELEASE_DATES = [
    "2022-06-15",
    "1950",
    "199",
    "99-03",
    "-123",
    "",
    " 202",
    "0007",
    "202\n",
    None,
    ABSENT,
]
RATING_STRINGS = [
    "7",
    "7.5",
    "07.50",
    "7.",
    ".5",
    "7,5",
    "1e1",
    "-1",
    "+1",
    " 7",
    "7 ",
    "٧",
    "",
    "\\N",
    "7\x85",
]
VOTE_COUNT_STRINGS = [
    "12",
    "0",
    "000000000000012",
    "2147483647",
    "2147483648",
    "1.0",
    "1.2k",
    "-5",
    "",
    "\\N",
]


class EdgeCaseTables:
    """Generates edge-case rows for each input table, using one method named after each table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, data_dir, specs):
        for spec in specs:
            write_parquet(
                f"{data_dir}/{spec.name}.parquet", spec, getattr(self, spec.name)()
            )

    def _some(self, choices, max_count):
        return self.random.choices(choices, k=self.random.randint(0, max_count))

    def _with_copies(self, rows):
        return rows + self.random.sample(rows, len(rows) // 6)

    def _stamp(self, day_offsets):
        time_of_day = self.pick(
            [time(), time(2, 30), time(2, 30, 0, 1), time(12), time(23, 59, 59, 999999)]
        )
        return datetime.combine(
            START_DATE + timedelta(days=self.pick(day_offsets)), time_of_day
        )

    def _object(self, **choices):
        sampled_fields = {name: self.pick(options) for name, options in choices.items()}
        return {
            name: value for name, value in sampled_fields.items() if value is not ABSENT
        }

    def _named(self):
        ids = [1, 2, 3, None, ABSENT]
        names = [*NAMES, None, ABSENT]
        return [self._object(id=ids, name=names) for _ in self._some([0], 4)]

    def _damaged(self, text):
        corrupt_variants = [
            None,
            "",
            "null",
            "[]",
            "{}",
            text[:-1],
            text[: len(text) // 2],
            text + "x",
        ]
        return (
            self.pick(corrupt_variants)
            if self.random.random() < 0.15
            else self.pick([text, f" {text}\n"])
        )

    def _record(self):
        names = [*TITLES, None, ABSENT, ABSENT]
        return self._object(
            id=[*IDS[:20], None, ABSENT],
            media_type=[*MEDIA_TYPES, ABSENT],
            title=names,
            name=names,
            original_title=names,
            original_name=names,
            overview=[
                "A heist at sea.",
                "A HEIST, again",
                "Ghosts at sea",
                "...",
                "",
                None,
                ABSENT,
            ],
            popularity=[*POPULARITIES, 7, ABSENT],
            vote_average=[0, 7.5, None],
            vote_count=[0, 12, None],
            genre_ids=[[], [1], [2, 1, 2], [9, 3], [None, 1], None, ABSENT],
            release_date=RELEASE_DATES,
            first_air_date=RELEASE_DATES,
            adult=[True, False, None, ABSENT],
            poster_path=['/a"b\\c.jpg', "null", "", None, ABSENT],
            origin_country=[[], ["US"], ["US", None, ""], [None], None, ABSENT],
            Extra=[{"media_type": "nested"}, ABSENT],
        )

    def _detail(self):
        return self._object(
            id=[*IDS[:20], None],
            external_ids=[{"imdb_id": self.pick(EXTERNAL_IDS)}] * 4
            + [{}, None, ABSENT],
            runtime=[0, 90, None, ABSENT],
            episode_run_time=[[], [45, 50], [0], [None, 30], None, ABSENT],
            revenue=[0, 2**33, None, ABSENT],
            budget=[0, 5, None, ABSENT],
            genres=[self._named()] * 4 + [None, ABSENT],
            networks=[self._named()] * 4 + [None, ABSENT],
        )

    def feed_pages(self):
        pages = []
        for pull_id in range(60):
            pull = self._object(
                feed_media=["all"] * 9 + ["tv"], feed_window=["day"] * 9 + ["week"]
            )
            pull |= {"pull_id": pull_id, "pulled_at": self._stamp([15, 16])}
            for page_no in (
                number for number in range(1, 8) if self.random.random() < 0.95
            ):
                results = [[self._record() for _ in range(3)]] * 12 + [[], None, ABSENT]
                body = self._object(
                    total_pages=[500] * 12 + [0, 2, 3, None, ABSENT], results=results
                )
                body_json = json.dumps(body, ensure_ascii=self.pick([True, False]))
                pages.append(
                    {**pull, "page_no": page_no, "body": self._damaged(body_json)}
                )
        return self._with_copies(pages)

    def detail_responses(self):
        return [
            {
                "response_id": response_id,
                "fetched_at": self._stamp([14, 15, 16]),
                "request_path": f"/{self.pick(['movie', 'tv'])}/{tmdb_id}",
                "http_status": self.pick([200] * 8 + [404, 429, None]),
                "body": self._damaged(
                    json.dumps(
                        self._detail() | self._object(id=[tmdb_id] * 9 + [ABSENT])
                    )
                ),
            }
            for response_id, tmdb_id in enumerate(self.random.choices(IDS[:20], k=300))
        ]

    def _dump(self, header, *column_choices):
        lines = ["\t".join(map(self.pick, column_choices)) for _ in range(400)]
        lines += [
            header,
            "tconst",
            "",
            " ",
            lines[0] + "\t",
            lines[1].rpartition("\t")[0],
        ]
        lines.append("\t" * (len(column_choices) - 1))
        dates = (self._stamp([14, 15, 16]).date() for _ in lines)
        return self._with_copies(
            [
                {"dump_date": dump_date, "line_text": line}
                for dump_date, line in zip(dates, lines)
            ]
        )

    def basics_dump(self):
        title_types = [
            "movie",
            "tvSeries",
            "tvMiniSeries",
            "tvMovie",
            "Movie",
            "short",
            "",
        ]
        field_values = [*TITLES, "\\N", "\\n", "19??"]
        return self._dump(
            "tconst\tmovie" + "\tx" * 7,
            ["tt1", "tconst2", "", "\\N"],
            title_types,
            *[field_values] * 7,
        )

    def ratings_dump(self):
        return self._dump(
            "tconst\taverageRating\tnumVotes",
            [*EXTERNAL_IDS[1:], "\\N"],
            RATING_STRINGS,
            VOTE_COUNT_STRINGS,
        )

    def trending_log(self):
        rows = []
        for _ in range(400):
            record = self._record()
            passthrough_fields = (
                "overview",
                "popularity",
                "vote_average",
                "vote_count",
                "media_type",
                "release_date",
            )
            rows.append(
                {
                    "ingested_at": self._stamp([12, 14, 15, 16, 18, 19]),
                    "source": "tmdb_trending",
                    "tmdb_id": record.get("id"),
                    "title": record.get("title") or record.get("name"),
                    "genre_ids": json.dumps(record.get("genre_ids", [])),
                    "raw_json": json.dumps(record, ensure_ascii=False),
                    **{name: record.get(name) for name in passthrough_fields},
                }
            )
        return self._with_copies(rows)

    def details_log(self):
        rows = []
        for index in range(300):
            record = self._detail() | {"serial": index}
            rows.append(
                {
                    "ingested_at": self._stamp([12, 13, 14, 15, 16, 18]),
                    "source": "tmdb_details",
                    "media_type": self.pick(["movie", "tv"]),
                    "tmdb_id": record["id"],
                    "imdb_id": (record.get("external_ids") or {}).get("imdb_id"),
                    "raw_json": json.dumps(record),
                    **{
                        name: record.get(name)
                        for name in ("runtime", "revenue", "budget")
                    },
                    **{
                        name: self._damaged(json.dumps(record.get(name)))
                        for name in ("genres", "networks")
                    },
                }
            )
        return self._with_copies(rows)

    def basics_log(self):
        numeric_strings = [
            "2020",
            "2021",
            "1949",
            "0",
            "999999999",
            "1000000000",
            "19??",
            " 90",
            "-1",
            "",
            None,
        ]
        rows = [
            self._object(
                ingested_at=[datetime(2024, 3, 1, 6), datetime(2024, 3, 9, 6)],
                source=["imdb_basics"],
                tconst=[*EXTERNAL_IDS, *(f"tt{number}" for number in range(5, 30))],
                title_type=["movie", "tvSeries", "tvMiniSeries", "tvMovie"],
                primary_title=[*TITLES, None],
                original_title=[*TITLES, None],
                is_adult=["0", "1", "2", "", None],
                start_year=numeric_strings,
                end_year=numeric_strings,
                runtime_minutes=numeric_strings,
                genres=[",".join(self._some(NAMES, 4))] * 5 + [None],
            )
            for _ in range(200)
        ]
        return self._with_copies(rows)

    def ratings_log(self):
        load_timestamps = [self._stamp([offset]) for offset in (13, 15, 15, 20)]
        rows = [
            self._object(
                ingested_at=load_timestamps,
                source=["imdb_ratings"],
                tconst=[
                    *EXTERNAL_IDS[:-1],
                    *(f"tt{number}" for number in range(5, 30)),
                ],
                average_rating=[1.0, 7.5, 7.5, 10.0, None],
                num_votes=[0, 10, 10, 2**31 - 1, None],
            )
            for _ in range(200)
        ]
        return self._with_copies(rows) + [
            {"ingested_at": self._stamp([17]), "source": "imdb_ratings"}
        ]

    def title_history(self):
        rows = []
        for tmdb_id in IDS:
            attributes = {}
            for offset in (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 13, 16, 17, 18):
                if not attributes or self.random.random() < 0.3:
                    attributes = self._object(
                        media_type=MEDIA_TYPES,
                        imdb_id=[f"tt{tmdb_id}", f"tt{tmdb_id + 2}", None, ""],
                        title=TITLES,
                        release_year=[
                            None,
                            -5,
                            199,
                            1949,
                            1950,
                            2014,
                            2015,
                            2022,
                            2023,
                            2025,
                            2026,
                        ],
                        genres=["|".join(self._some(NAMES, 5))] * 6 + [None],
                        networks=["|".join(self._some(NAMES, 3))] * 6 + [None],
                        tmdb_vote_average=[None, 0.0, 6.1, 8.3],
                        tmdb_vote_count=[None, 0, 1, 9, 10, 999, 1000, 2**31 - 1],
                        imdb_rating=[None, 1.0, 7.1, 7.1, 10.0],
                        imdb_vote_count=[None, 0, 10, 2**31 - 1],
                        revenue=[None, 0, 10, 30, 2**40],
                        budget=[None, 0, 10, 20],
                    )
                if self.random.random() < (0.25 if tmdb_id % 4 == 0 else 0.95):
                    key = {
                        "snapshot_date": START_DATE + timedelta(days=offset),
                        "tmdb_id": tmdb_id,
                    }
                    rows.append(
                        {**key, **attributes, "popularity": self.pick(POPULARITIES)}
                    )
        return rows


INPUT_TABLES = (
    schemas.FEED_PAGES,
    schemas.DETAIL_RESPONSES,
    schemas.BASICS_DUMP,
    schemas.RATINGS_DUMP,
    schemas.TRENDING_LOG,
    schemas.DETAILS_LOG,
    schemas.BASICS_LOG,
    schemas.RATINGS_LOG,
    schemas.TITLE_HISTORY,
)
