"""Solver for linear systems with one unknown per tag, where tags are coupled by co-occurrence on items.

Given the item-tag incidence matrix `A`, the system is `(diag(d) + A^T diag(w) A) x = b`. Ridge regression
on tags and random walks over tags both take this form. The system must be positive definite, and is solved by
the conjugate gradient method with a Jacobi (diagonal) preconditioner.

Each iteration sends one value per tag to the items and one value per item back to the tags. Tag pairs are never
materialized, so an item's cost is linear in its tag count, and only four sums are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    sort_array,
    zeroifnull,
)

from marquee.operators.joins import lookup_join
from marquee.scratch import IterationCheckpointer, materialize

TOLERANCE = 1e-13
MAX_ITERATIONS = 10_000

_STATE_COLUMNS = ("diagonal", "pivot", "value", "residual", "direction")


def _build_memberships(items_df: DataFrame) -> DataFrame:
    """Return one row per `item` and `tag`, merging items with identical tag sets and summing their `weight`."""
    tag_sets_df = items_df.groupBy(sort_array("tags").alias("tags")).agg(
        F.sum("weight").alias("weight")
    )
    indexed_df = tag_sets_df.withColumn("item", monotonically_increasing_id())
    return materialize(
        indexed_df.select("item", explode("tags").alias("tag"), "weight"), "tag-sets"
    )


def _with_matvec_product(state_df: DataFrame, memberships_df: DataFrame) -> DataFrame:
    """Add `image`, the product of the system matrix and the search `direction` vector."""
    item_terms_df = (
        lookup_join(
            memberships_df, state_df.select("tag", "direction"), ["tag"], "inner"
        )
        .groupBy("item")
        .agg(
            collect_list("tag").alias("tags"),
            F.sum(col("weight") * col("direction")).alias("image"),
        )
        .select(explode("tags").alias("tag"), "image")
    )
    diagonal_terms_df = state_df.selectExpr(
        "tag", *_STATE_COLUMNS, "diagonal * direction AS image"
    )
    sum_exprs = (F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "image"))
    return (
        diagonal_terms_df.unionByName(item_terms_df, allowMissingColumns=True)
        .groupBy("tag")
        .agg(*sum_exprs)
    )


def solve_tag_system(items_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Solve the system and return the `value` of each `tag`.

    `items_df` has an array of distinct `tags` and a `weight`. `terms_df` has each `tag`, its `diagonal` and `target`.
    """
    memberships_df = _build_memberships(items_df)
    weights_df = memberships_df.groupBy("tag").agg(F.sum("weight").alias("own"))
    pivots_df = terms_df.join(weights_df, "tag", "left").withColumn(
        "pivot", col("diagonal") + zeroifnull("own")
    )
    state_df = pivots_df.selectExpr(
        "*", "0D AS value", "target AS residual", "target / pivot AS direction"
    )
    checkpointer = IterationCheckpointer(items_df.sparkSession, "tag-state")
    error_threshold = None
    residual, direction, matvec, preconditioner = map(
        col, ("residual", "direction", "image", "pivot")
    )
    # These inner products also determine the error after the step, so each iteration needs only one pass.
    inner_products = {
        "error": F.sum(residual * residual / preconditioner),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / preconditioner),
        "reach": F.sum(matvec * matvec / preconditioner),
    }
    for _ in range(MAX_ITERATIONS):
        state_df, sums = checkpointer.store(
            _with_matvec_product(state_df, memberships_df), **inner_products
        )
        error = sums["error"] or 0.0
        error_threshold = (
            error * TOLERANCE**2 if error_threshold is None else error_threshold
        )
        if error <= error_threshold:
            return state_df.select("tag", "value")
        alpha = error / sums["curvature"]
        beta = (
            max(
                error - 2 * alpha * sums["overlap"] + alpha * alpha * sums["reach"], 0.0
            )
            / error
        )
        updates = {
            "value": col("value") + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        state_df = state_df.withColumns(updates).withColumn(
            "direction", residual / preconditioner + beta * direction
        )
    raise ArithmeticError(f"no solution within {MAX_ITERATIONS} iterations")
