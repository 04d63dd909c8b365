"""Exact top-k search by inner product with pivot-table elimination.

Giving all candidates the same length by an extra component makes a large
inner product a small distance.  Every row's distances to some pivots are
worked out once and stored.  By the triangle inequality the largest difference
between a query's and a candidate's distances bounds how near they can be, so
candidates are evaluated in the order of their bounds until the next bound is
below the k-th score found.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task.  A query starts from the k-th score it reaches among the rows that the
pivots were picked from, so that blocks without near candidates stop early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import matrix
from tidemark.llm.workfiles import stored
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

CANDIDATES, QUERIES = 8192, 1024  # rows of a block
PIVOTS, PICKED_FROM = 32, 1024  # pivots, and the rows they are picked from
FIRST = 256  # candidates evaluated before the first look at the next bound; each further step takes twice as many


class Pivots:
    """Pivots picked from some of the candidates.

    ``reach`` is the largest squared length of any candidate.  Vectors with
    fewer components are filled up with zeros, which changes no distance.
    """

    def __init__(self, sample: pa.ChunkedArray, reach: float, count: int = PIVOTS):
        self.sizes = sample.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        self.width, self.reach = int(self.sizes.max(initial=0)), reach
        self.sample = matrix(sample, self.width)
        lifted = self.lifted(self.sample)
        places = [0][: len(lifted)]
        least = np.full(len(lifted), np.inf)
        while places and len(places) < min(count, len(lifted)):  # each the farthest from those before
            least = np.minimum(least, ((lifted - lifted[places[-1]]) ** 2).sum(axis=1))
            places.append(int(least.argmax()))
        self.points = lifted[places]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Candidates with the component that gives all of them the same length."""
        return np.column_stack([rows, np.sqrt(np.maximum(0, self.reach - (rows ** 2).sum(axis=1)))])

    def of_candidates(self, embedding: pa.Array) -> np.ndarray:
        """Distance of each candidate to each pivot."""
        rows, points = self.side_by_side(embedding, self.points[:, :-1])
        products = rows @ points.T + self.lifted(rows)[:, -1:] * self.points[:, -1]
        return np.sqrt(np.maximum(0, 2 * (self.reach - products))).astype(np.float32)

    def of_queries(self, embedding: pa.Array) -> np.ndarray:
        """Distance of each query, which has no extra component, to each pivot."""
        rows, points = self.side_by_side(embedding, self.points[:, :-1])
        squares = (rows ** 2).sum(axis=1)[:, None] + self.reach - 2 * rows @ points.T
        return np.sqrt(np.maximum(0, squares)).astype(np.float32)

    def floors(self, embedding: pa.Array, k: int) -> np.ndarray:
        """A score that at least ``k`` candidates of the query's length reach, the query itself not counted."""
        rows, sample = self.side_by_side(embedding, self.sample)
        if len(sample) <= k:
            return np.full(len(rows), -np.inf)
        sizes = embedding.value_lengths().to_numpy(zero_copy_only=False)
        scores = np.where(sizes[:, None] == self.sizes, rows @ sample.T, -np.inf)
        return np.partition(scores, -k - 1, axis=1)[:, -k - 1]

    def side_by_side(self, embedding: pa.Array, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and points as matrices of one width."""
        width = max([self.width, *embedding.value_lengths().to_pylist()])
        return matrix(embedding, width), np.pad(points, ((0, 0), (0, width - self.width)))


def score_bounds(table: np.ndarray, own: np.ndarray, squared_length: float, reach: float) -> np.ndarray:
    """Highest score each candidate can have; ``table`` has a line for each pivot, ``own`` the query's distances."""
    gap = np.abs(table - own[:, None]).max(axis=0, initial=0).astype(np.float64)
    total = squared_length + reach
    bound = (total - gap ** 2) / 2 + 1e-5 * (total + 1)  # well above what rounding can take from it
    return np.where(np.isnan(bound), np.inf, bound)


def best_matches(query: np.ndarray, candidates: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int,
                 floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray, int]:
    """Places and scores of the ``k`` best candidates, and how many were evaluated.

    Candidates with a bound of minus infinity are ruled out, and those below ``floor`` may be left out.  Equal scores go to the smaller id.
    """
    order = np.argsort(-bounds)[: np.count_nonzero(bounds > -np.inf)]
    best, scores = np.zeros(0, np.int64), np.zeros(0)
    done, step = 0, FIRST
    while done < len(order) and bounds[order[done]] >= floor:
        look = order[done: done + step]
        best, scores = np.append(best, look), np.append(scores, candidates[look] @ query)
        if len(best) > k:
            near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            near = near[np.lexsort((ids[best[near]], -scores[near]))[:k]]
            best, scores = best[near], scores[near]
        if len(best) == k:
            floor = max(floor, scores.min())
        done, step = done + len(look), 2 * step
    return best, scores, done


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, the row itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is an SQL
    condition.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller id.  Vectors that are null or
    hold a null or non-finite component take no part, and only vectors of one
    length are compared.  Scores of whole-number vectors are exact up to 2^53.
    """
    ship_by_value()
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    # Written once, so that a row has the same number as a query and as a candidate.
    rows = stored(vectors.where(usable).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(F.expr(is_query), F.lit(False)).alias("_asks"),
        F.monotonically_increasing_id().alias("_row"), F.size("embedding").alias("_size")), "vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    totals = rows.agg(F.count("*"), F.count_if("_asks"), F.max(square)).first()
    across, down = (max(1, -(-n // size)) for n, size in zip(totals, (CANDIDATES, QUERIES)))
    picked = rows.orderBy(F.xxhash64("_row")).limit(PICKED_FROM).select("embedding").toArrow()["embedding"]
    pivots = Pivots(picked, (totals[2] or 0.0) * (1 + 1e-9))

    def lists(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), rows.ravel())

    @F.arrow_udf("array<float>")
    def offered_distances(embedding: pa.Array) -> pa.Array:
        return lists(pivots.of_candidates(embedding))

    @F.arrow_udf("array<float>")
    def asked_distances(embedding: pa.Array) -> pa.Array:
        return lists(pivots.of_queries(embedding))

    @F.arrow_udf("double")
    def floor_score(embedding: pa.Array) -> pa.Array:
        return pa.array(pivots.floors(embedding, k))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", number, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked = stored(rows.where("_asks").select(
        "vec_id", "embedding", "_row", "_size", asked_distances("embedding").alias("distances"), floor_score("embedding").alias("floor")), "queries")
    # Both sides stem from one table; names of their own keep Spark from mixing up their columns.
    offered = stored(rows.select(
        F.col("vec_id").alias("found_id"), F.col("embedding").alias("offered"), "_row", "_size",
        offered_distances("embedding").alias("table")), "candidates")

    def per_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(candidates):
            size, count = queries["_size"][0].as_py(), len(pivots.points)
            points, ids, numbers = matrix(candidates["offered"], size), candidates["found_id"].to_numpy(), candidates["_row"].to_numpy()
            table = np.ascontiguousarray(matrix(candidates["table"], count).T)
            for vector, own, query_id, number, floor in zip(
                    matrix(queries["embedding"], size), matrix(queries["distances"], count),
                    *(queries[c].to_pylist() for c in ("vec_id", "_row", "floor"))):
                bounds = score_bounds(table, own, vector @ vector, pivots.reach)
                bounds[numbers == number] = -np.inf
                best, scores, _ = best_matches(vector, points, ids, bounds, k, floor)
                found.append((np.full(len(best), query_id), np.full(len(best), number), ids[best], scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "_query", "vec_id", "score"])

    cell = ("_across", "_down", "_size")
    found = dealt(asked, "_down", down, "_across", across).groupBy(*cell).cogroup(
        dealt(offered, "_across", across, "_down", down).groupBy(*cell)).applyInArrow(
        per_cell, "query_id long, _query long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """Best matches of every ``every``-th embedding by id, on vectors scaled and rounded down to whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(finite, whole).alias("embedding"))
    return top_k(vectors, f"vec_id % {every} = 0", k).withColumn("score", F.col("score").cast("long"))
