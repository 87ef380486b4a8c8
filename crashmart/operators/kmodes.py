"""k-modes clustering of weighted categorical rows (Huang, 1998). Null is treated as its own category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    desc,
    equal_null,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    zip_with,
)

from crashmart.operators.frames import literal_value

Centre = list[str | None]


def fit_modes(
    df: DataFrame, features_col: str, weight_col: str, k: int
) -> list[Centre]:
    """Fit up to ``k`` centres to a materialized DataFrame of string feature arrays and weights.

    Each iteration is one aggregation that returns ``k`` centres. A centre's value is replaced only by a
    strictly more frequent one, so every update reduces total mismatches and guarantees convergence. At
    convergence, each row is assigned to its nearest centre and each centre is a mode of its cluster.
    The result is deterministic.
    """
    centres = _init_centres(df, features_col, weight_col, k)
    while centres:
        exploded_df = assign_clusters(df, features_col, centres).select(
            "*", posexplode(features_col).alias("place", "value")
        )
        differs_from_centre = ~col("value").eqNullSafe(get("centre", "place"))
        frequencies_df = exploded_df.groupBy(
            "cluster_id", "place", "value", differs_from_centre.alias("is_new")
        ).agg((-F.sum(weight_col)).alias("rarity"))
        modes_df = frequencies_df.groupBy("cluster_id", "place").agg(
            min_by("value", struct("rarity", "is_new", "value"))
        )
        updated_centres: dict[int, Centre] = {}
        for cluster_id, _, value in sorted(modes_df.collect()):
            updated_centres.setdefault(cluster_id, []).append(value)
        if list(updated_centres.values()) == centres:
            break
        centres = list(updated_centres.values())
    return centres


def assign_clusters(
    df: DataFrame, features_col: str, centres: list[Centre]
) -> DataFrame:
    """Add the nearest ``centre``, its 1-based ``cluster_id`` and the Hamming distance to it (``mismatches``)."""
    candidates = transform(
        literal_value(centres, "array<array<string>>"),
        lambda centre, index: struct(
            size(array_remove(zip_with(features_col, centre, equal_null), True)).alias(
                "mismatches"
            ),
            (index + 1).alias("cluster_id"),
            centre.alias("centre"),
        ),
    )
    return df.select("*", inline(array(array_min(candidates))))


def _init_centres(
    df: DataFrame, features_col: str, weight_col: str, k: int
) -> list[Centre]:
    """Choose each initial centre as the row that maximizes weight times distance to the nearest existing centre.

    This follows Cao, Liang and Bai (2009), using the row weight as density and all rows as candidates.
    """
    centres: list[Centre] = []
    while len(centres) < k:
        scored_df = (
            assign_clusters(df, features_col, centres)
            if centres
            else df.withColumn("mismatches", lit(1))
        )
        best_row = (
            scored_df.filter("mismatches > 0")
            .orderBy(desc(col(weight_col) * col("mismatches")), features_col)
            .first()
        )
        if best_row is None:
            break
        centres.append(best_row[features_col])
    return centres
