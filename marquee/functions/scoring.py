"""Business rules that derive scores and labels from popularity and ratings.

Do not rearrange the floating-point arithmetic: with doubles, `105 > 100 * 1.05` is false while
`105 / 100 - 1 > 0.05` is true, and `100 * 11 / 20` equals 55 while `11 / 20 * 100` does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

# Multipliers on the previous day's popularity that set the rising and falling thresholds.
RISING_FACTOR = 1.05
FALLING_FACTOR = 0.95

# Velocity score thresholds for each label, and the popularity a breakout must exceed.
BREAKOUT_SCORE = 90
CLIMBING_SCORE = 55
NEUTRAL_SCORE = 50
FADING_SCORE = 45
BREAKOUT_POPULARITY = 50

# Chart display symbol for each trend direction.
DIRECTION_SYMBOLS = {"rising": "↑", "falling": "↓", "stable": "→", "new": "★"}


def popularity_change(popularity: Column, previous: Column) -> Column:
    """Return the day-over-day change in popularity, or 0 if either value is null."""
    return coalesce(popularity - previous, lit(0.0))


def trend_direction(popularity: Column, previous: Column) -> Column:
    """Classify the trend as `rising`, `falling` or `stable`, or as `new` if `previous` is null."""
    return (
        when(previous.isNull(), "new")
        .when(popularity > previous * RISING_FACTOR, "rising")
        .when(popularity < previous * FALLING_FACTOR, "falling")
        .otherwise("stable")
    )


def minmax_score(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale `value` to the range 0-100. Returns the neutral score if `low` equals `high`."""
    return coalesce(
        try_divide(100.0 * (value - low), high - low), lit(float(NEUTRAL_SCORE))
    )


def velocity_label(score: Column, popularity: Column) -> Column:
    """Return `breakout`, `climbing`, `fading` or `steady`. Labels are relative and ignore the sign of the change."""
    return (
        when((score >= BREAKOUT_SCORE) & (popularity > BREAKOUT_POPULARITY), "breakout")
        .when(score >= CLIMBING_SCORE, "climbing")
        .when(score <= FADING_SCORE, "fading")
        .otherwise("steady")
    )


def direction_symbol(direction: Column) -> Column:
    """Map a trend direction to its display symbol, or to `?` if it is not recognized."""
    symbol_map = create_map(
        *(lit(item) for pair in DIRECTION_SYMBOLS.items() for item in pair)
    )
    return coalesce(try_element_at(symbol_map, direction), lit("?"))


def weighted_rating(
    rating_col: str = "imdb_rating", votes_col: str = "imdb_vote_count"
) -> Column:
    """Aggregate to the vote-weighted mean rating, or null if there are no votes. Null ratings count as 0."""
    weighted_sum = F.sum(coalesce(rating_col, lit(0.0)) * col(votes_col))
    return when(F.sum(votes_col) > 0, try_divide(weighted_sum, F.sum(votes_col)))
