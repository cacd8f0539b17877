"""Exact search for the vectors with the largest inner products, on a pivot-distance index.

Vectors get one more component that makes them all equally long, which turns
the largest inner product into the smallest distance.  Every vector is filed
under its nearest pivot and its distance to it; the distances are cut into
rings.  A query first searches the ring it would be filed in.  Its k-th best
score there bounds how far away better vectors can be, and the triangle
inequality tells which other rings reach that close; only those are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

PIVOTS, RINGS = 12, 6
#: Vectors and queries that are multiplied in one go.  Queries of a block are filed in the same or neighbouring rings.
BLOCK, QUERY_BLOCK = 8192, 2048
SLACK = 1e-6


def quantised(rows: DataFrame, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, vector)`` with each component x as floor(scale * x), worked out in double precision.

    Rows whose vector is null, empty, or has a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite).select(F.col(key).alias("id"), whole.alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _distances(x: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots, whose last component is the one that evens out lengths."""
    squares = (x**2).sum(axis=1) + extra**2
    return np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(axis=1) - 2 * (x @ pivots[:, :-1].T + np.outer(extra, pivots[:, -1])), 0))


def _best(score: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each query's k largest scores, the smaller id first among equals, never the query itself."""
    score = np.where(ids[None, :] == queries[:, None], -np.inf, score)
    order = np.argsort(ids, kind="stable")
    if len(ids) > k:
        least = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
        rows, columns = np.nonzero((score >= least)[:, order])
    else:
        rows, columns = np.nonzero(np.isfinite(score)[:, order])
    columns = order[columns]
    ranked = np.lexsort((ids[columns], -score[rows, columns], rows))
    rows, columns = rows[ranked], columns[ranked]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    chosen = (place < k) & np.isfinite(score[rows, columns])
    return rows[chosen], columns[chosen]


def _visited(stored: DataFrame, visits: DataFrame) -> DataFrame:
    """The stored vectors, once for each block of queries that visits their slice of a ring."""
    return stored.join(visits, ["ring", "slice"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product: ``(query_id, rank, id, score)``.

    Both tables hold ``(id, vector)`` of whole numbers with one number of
    components.  A vector with the query's own id takes no part.  Ties go to
    the smaller id; a query gets fewer rows if there are fewer other vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = vectors.agg(F.max(square)).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    pivots = _matrix(sample["vector"])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))])

    @F.pandas_udf("pivot int, distance double")
    def filed(x: pd.Series) -> pd.DataFrame:
        own = _matrix(x)
        far = _distances(own, np.sqrt(np.maximum(longest - (own**2).sum(axis=1), 0)), pivots)
        at = far.argmin(axis=1)
        return pd.DataFrame({"pivot": at.astype("i4"), "distance": far[np.arange(len(far)), at]})

    index = vectors.withColumn("filed", filed("vector")).select("id", "vector", "filed.*").checkpoint()
    cuts = index.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)], 1000).alias("cuts"))
    ring = F.size(F.filter("cuts", lambda c: c < F.col("distance")))
    index = index.join(F.broadcast(cuts), "pivot").select("id", "vector", "distance", (F.col("pivot") * RINGS + ring).alias("ring"))
    rings = index.groupBy("ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("size")).orderBy("ring").toPandas()
    number, low, high = (rings[c].to_numpy() for c in ("ring", "low", "high"))
    slices = np.ceil(rings["size"].to_numpy() / BLOCK).astype(int)
    slice_count = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(number, slices) for x in pair]), F.col("ring"))
    stored = index.select("id", "vector", "ring", F.pmod(F.xxhash64("id"), slice_count).cast("int").alias("slice"))

    keys = ["ring", "slice", "block"]

    def reach(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How near each ring comes to each query, and the queries' squared lengths."""
        far = _distances(x, np.zeros(len(x)), pivots)[:, number // RINGS]
        return np.maximum(np.maximum(low - far, far - high), 0) * (1 - SLACK), (x**2).sum(axis=1)

    @F.pandas_udf("int")
    def home_ring(x: pd.Series) -> pd.Series:
        return pd.Series(reach(_matrix(x))[0].argmin(axis=1).astype("i4"))

    asked = queries.withColumn("home", home_ring("vector")).checkpoint()
    asking = asked.groupBy("home").count().orderBy("home").collect()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    # Neighbouring rings with few queries share a block; a ring with many fills several.
    before = np.cumsum([0, *(r["count"] for r in asking)])
    dealt = [(F.lit(r.home), F.array(F.lit(int(n) // QUERY_BLOCK), F.lit(-(-r["count"] // QUERY_BLOCK)))) for r, n in zip(asking, before)]
    place = F.element_at(F.create_map(*[x for pair in dealt for x in pair]), F.col("home"))
    asked = asked.select("id", "vector", (place[0] + F.pmod(F.xxhash64("id"), place[1])).cast("int").alias("block"))

    def visits(choose):
        """One row for each query and slice of the rings that ``choose`` picks."""

        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    rows, columns = np.nonzero(choose(batch, *reach(_matrix(batch["vector"]))))
                    times = slices[columns]
                    out = batch[["id", "vector", "block"]].iloc[np.repeat(rows, times)]
                    yield out.assign(ring=np.repeat(number[columns], times), slice=np.concatenate([np.zeros(0, int), *map(np.arange, times)]))

        return of

    def search(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(other):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        score = _matrix(own["vector"]) @ _matrix(other["vector"]).T
        ids, asking = other["id"].to_numpy(), own["id"].to_numpy()
        rows, columns = _best(score, ids, asking, k)
        return pd.DataFrame({"query_id": asking[rows], "id": ids[columns], "score": score[rows, columns].astype("int64")})

    def blocks(choose):
        """The slices that each block of queries visits, without the queries."""

        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for found in visits(choose)(batches):
                yield found[keys].drop_duplicates()

        return of

    def searched(who: DataFrame, choose) -> DataFrame:
        visiting = who.mapInPandas(visits(choose), "id long, vector array<double>, block int, ring int, slice int")
        sent = _visited(stored, who.mapInPandas(blocks(choose), "ring int, slice int, block int").distinct())
        return visiting.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")

    def home(batch, gap, squares):
        return np.arange(len(number)) == gap.argmin(axis=1)[:, None]

    def within(batch, gap, squares):
        best_possible = (squares[:, None] + longest - gap**2) / 2
        return (best_possible >= batch["bound"].to_numpy()[:, None] - 0.5) & ~home(batch, gap, squares)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    first = searched(asked, home).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank").checkpoint()
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("bound"))
    bounded = asked.join(bounds, F.col("id") == F.col("query_id"), "left").select("id", "vector", "block", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    found = first.unionByName(searched(bounded, within))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
