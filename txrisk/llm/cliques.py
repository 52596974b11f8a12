"""Detect cliques of near-duplicate vectors without pairwise comparisons.

By the triangle inequality, vectors within half the threshold angle of a centroid are all linked to each other.
One cosine per vector therefore identifies a clique of any size. A poor centroid only makes its clique smaller.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double, let
from txrisk.llm.tasks import broadcast_if_small
from txrisk.sources.scratch import Scratch

# Safety margin on a member's similarity to the centroid, so that rounding error never determines an edge.
_MARGIN = 1e-9
_MEMBERS_PER_SALT = 4096

_DIRECTION_EXPR = let(
    "_top",
    "array_max(transform(embedding, x -> abs(double(x))))",
    "transform(embedding, x -> x / _top)",
)


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0d, (total, term) -> total + term)"


def _compute_centroids(candidates: DataFrame) -> DataFrame:
    """Sum the direction vectors of each ``home`` bucket and replicate the result for each salt."""
    components = candidates.selectExpr(
        "home", "salts", "posexplode(direction) AS (axis, value)"
    )
    axis_totals = components.groupBy("home", "salts", "axis").agg(
        F.sum("value").alias("total")
    )
    centroids = axis_totals.groupBy("home", "salts").agg(
        F.expr("sort_array(collect_list((axis, total))).total AS centre")
    )
    return centroids.selectExpr(
        "home", "centre", "explode(sequence(0L, salts - 1)) AS salt"
    )


def find_cliques(
    vectors: DataFrame,
    hot_buckets: DataFrame,
    cosine_threshold: float,
    scratch: Scratch,
) -> DataFrame:
    """Return each clique member's ``row_no``, ``clique`` (the clique's smallest ``row_no``) and implied edges.

    ``vectors`` has a unique ``row_no``, ``vec_id``, ``copies`` and ``embedding``. ``hot_buckets`` has the ``bucket``
    and ``size`` of each oversized bucket containing a ``row_no``; rows with the same largest bucket share a centroid.
    Each member ``node`` is connected to ``other``, and ``links`` counts its edges to the copies of all other members.
    """
    assignments = hot_buckets.groupBy("row_no").agg(
        F.expr("max((size, bucket)) AS largest")
    )
    num_salts_expr = f"ceil(largest.size / {_MEMBERS_PER_SALT}) AS salts"
    assignments = scratch.table(
        assignments.selectExpr("row_no", "largest.bucket AS home", num_salts_expr),
        "homes",
    )
    candidates = vectors.join(broadcast_if_small(assignments), "row_no")
    candidates = candidates.selectExpr(
        "*", "pmod(xxhash64(row_no), salts) AS salt", f"{_DIRECTION_EXPR} AS direction"
    )

    norm_product = (
        f"sqrt({_dot('direction', 'direction')} * {_dot('centre', 'centre')})"
    )
    is_near_centroid = f"{_dot('direction', 'centre')} > {double(math.sqrt((1 + cosine_threshold) / 2) + _MARGIN)} * {norm_product}"
    members = candidates.join(_compute_centroids(candidates), ["home", "salt"]).where(
        is_near_centroid
    )
    members = scratch.table(
        members.select("row_no", "vec_id", "copies", "home"), "clique-members"
    )

    agg_exprs = (
        "min(row_no) AS clique",
        "min(vec_id) AS other",
        "sum(copies) AS everyone",
    )
    cliques = scratch.table(
        members.groupBy("home").agg(*map(F.expr, agg_exprs)), "cliques"
    )
    members = members.join(broadcast_if_small(cliques), "home")
    return members.selectExpr(
        "row_no", "clique", "vec_id AS node", "other", "everyone - copies AS links"
    )
