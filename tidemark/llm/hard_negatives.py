"""Hard negatives by angular triangle filtering.

For an anchor, its positives are the nearest rows of its own label, and the
hard negatives of a positive are the rows of other labels that score almost as
high as it does.  The angles of every row to some reference directions are
worked out once and stored.  By the triangle inequality two rows' angles to a
direction bound the angle between them from both sides, and with the rows'
lengths this gives an interval for their score.  Only rows whose interval
reaches into the window of wanted scores are scored.

Rows and anchors are dealt into blocks, and each pair of blocks is one task,
so neither a frequent label nor a repeated vector can fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.workfiles import stored
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

# Numbers in the vectors of one block.
VALUES = 1 << 19
# Reference directions, and the rows they are picked from.
DIRECTIONS, PICKED_FROM = 32, 1024
# Added to each side of an angle between rows: far more than rounding can take from it.
SLACK = 1e-5


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), values.dtype)
    rows[np.arange(width) < vectors.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = values
    return rows


def norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows ** 2).sum(axis=1))


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction; a row of zeros counts as at a right angle."""
    lengths = np.maximum(norms(rows)[:, None] * norms(directions), 1e-300)
    return np.arccos(np.clip(rows @ directions.T / lengths, -1, 1)).astype(np.float32)


def spread_directions(rows: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Rows that point in different directions, each the farthest from those before it."""
    rows = rows[norms(rows) > 0]
    chosen = [0][: len(rows)]
    nearest = np.full(len(rows), np.inf)
    while chosen and len(chosen) < min(count, len(rows)):
        nearest = np.minimum(nearest, angles_to(rows, rows[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return rows[chosen]


def score_bounds(angles: np.ndarray, lengths: np.ndarray, own_angles: np.ndarray, own_length: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that rows can have with a vector.

    ``angles`` has a column for each row and a line for each direction.
    """
    own = own_angles[:, None]
    least = np.abs(angles - own).max(axis=0, initial=0).astype(np.float64)
    both = angles + own
    most = np.minimum(both, np.float32(2 * np.pi) - both).min(axis=0, initial=np.float32(np.pi)).astype(np.float64)
    reach = lengths * own_length
    slack = 1e-9 * reach + 1e-6
    return reach * np.cos(np.minimum(most + SLACK, np.pi)) - slack, reach * np.cos(np.maximum(least - SLACK, 0)) + slack


class Block:
    """Rows of one block, ordered by label, with their stored angles."""

    def __init__(self, rows: pa.Table, labels: np.ndarray, width: int):
        self.order = np.argsort(labels, kind="stable")
        self.labels = labels[self.order]
        self.ids = rows["vec_id"].to_numpy()[self.order]
        self.numbers = rows["_row"].to_numpy()[self.order]
        self.vectors = matrix(rows["embedding"], width)[self.order]
        self.lengths = norms(self.vectors)
        count = len(rows["angles"].combine_chunks().flatten()) // max(1, len(rows))
        self.angles = np.ascontiguousarray(matrix(rows["angles"], count)[self.order].T)

    def positives(self, vector: np.ndarray, angles: np.ndarray, number: int, label: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows with this label, the row of this number left out."""
        a, b = np.searchsorted(self.labels, [label, label + 1])
        low, high = score_bounds(self.angles[:, a:b], self.lengths[a:b], angles, norms(vector[None])[0])
        others = self.numbers[a:b] != number
        low = low[others]
        # At least k rows reach the k-th highest lower bound, so rows that cannot are out.
        floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        look = a + np.flatnonzero(others & (high >= floor))
        scores = self.vectors[look] @ vector
        best = np.lexsort((self.ids[look], -scores))[:k]
        return self.ids[look[best]], scores[best]

    def negatives(self, vector: np.ndarray, angles: np.ndarray, label: int, wanted: np.ndarray, k: int,
                  share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each wanted score, ids and scores of the ``k`` best rows of other labels from ``share`` of it up to it."""
        a, b = np.searchsorted(self.labels, [label, label + 1])
        low, high = score_bounds(self.angles, self.lengths, angles, norms(vector[None])[0])
        overlap = (high >= share * wanted.min()) & (low <= wanted.max())
        overlap[a:b] = False
        look = np.flatnonzero(overlap)
        scores = self.vectors[look] @ vector
        near = np.flatnonzero((scores >= share * wanted.min() - 1) & (scores <= wanted.max()))
        near = near[np.lexsort((self.ids[look[near]], -scores[near]))]
        ids, scores = self.ids[look[near]], scores[near]
        for score in wanted:
            first = np.searchsorted(-scores, -score)
            yield ids[first: first + k], scores[first: first + k]


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is
    an SQL condition.  A row's score is its inner product with the anchor.  An
    anchor's positives are the best rows of its label, itself left out; a
    positive's negatives are the best rows of other labels that score at most
    as high as it and at least ``percent`` of that.  Equal scores go to the
    smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; scores of whole-number vectors
    are exact up to 2^46.  Rows without a label or vector, or with a null or
    non-finite component, take no part.  Shorter vectors count as filled up
    with zeros, repeated rows are ranked one by one, and other columns are
    ignored.
    """
    ship_by_value()
    rows = with_angles(vectors, is_anchor)
    totals = rows.agg(F.count("*"), F.count_if("_anchor"), F.max(F.size("embedding"))).first()
    width = max(1, totals[2] or 1)
    across, down = (max(1, -(-n * width // VALUES)) for n in totals[:2])

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", number, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    offered = dealt(rows.drop("_anchor"), "_across", across, "_down", down)
    anchors = rows.where("_anchor").select("_row", F.col("vec_id").alias("anchor_id"), "label", "embedding", "angles")

    def per_cell(asked: DataFrame, fields: str, answer) -> DataFrame:
        """``answer(block, label, vector, angles, row)`` for every anchor and block; it gives rows of numbers."""
        schema = ", ".join(f"{f} double" if f.endswith("score") else f"{f} long" for f in fields.split())

        def cell(asked: pa.Table, offered: pa.Table) -> pa.Table:
            found = []
            if len(asked) and len(offered):
                labels = pa.chunked_array([*asked["label"].chunks, *offered["label"].chunks]).combine_chunks().dictionary_encode().indices
                codes = labels.to_numpy(zero_copy_only=False)
                block = Block(offered, codes[len(asked):], width)
                own, angles = matrix(asked["embedding"], width), matrix(asked["angles"], len(block.angles))
                for i, row in enumerate(asked.drop_columns(["label", "embedding", "angles"]).to_pylist()):
                    found += answer(block, codes[i], own[i], angles[i], row)
            columns = list(zip(*found)) or [[] for _ in fields.split()]
            return pa.table([pa.array(c, pa.float64() if f.endswith("score") else pa.int64())
                             for c, f in zip(columns, fields.split())], fields.split())

        keys = ("_across", "_down")
        # Both sides stem from one table; names of their own keep Spark from mixing up their columns.
        return dealt(asked, "_down", down, "_across", across).groupBy(*keys).cogroup(
            offered.groupBy(*keys)).applyInArrow(cell, schema)

    def near(block: Block, label: int, vector: np.ndarray, angles: np.ndarray, row: dict) -> list[tuple]:
        ids, scores = block.positives(vector, angles, row["_row"], label, positives)
        return [(row["_row"], i, s) for i, s in zip(ids.tolist(), scores.tolist())]

    def hard(block: Block, label: int, vector: np.ndarray, angles: np.ndarray, row: dict) -> list[tuple]:
        wanted = np.array([p["positive_score"] for p in row["wanted"]])
        return [(row["_row"], row["anchor_id"], p["place"], p["positive_id"], p["positive_score"], i, s)
                for p, found in zip(row["wanted"], block.negatives(vector, angles, label, wanted, negatives, percent / 100))
                for i, s in zip(*map(np.ndarray.tolist, found)) if percent * p["positive_score"] <= 100 * s]

    best = ranked(per_cell(anchors, "_row positive_id positive_score", near), ["_row"], "positive_score", "positive_id", positives, "place")
    # No negative can score between 80 percent of a negative score and that score.
    wanted = best.where("positive_score >= 0").groupBy("_row").agg(
        F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("wanted"))
    asked = stored(anchors.join(wanted, "_row"), "positives")
    found = per_cell(asked, "_row anchor_id place positive_id positive_score negative_id negative_score", hard)
    return ranked(found, ["_row", "place"], "negative_score", "negative_id", negatives, "rank").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def with_angles(vectors: DataFrame, is_anchor: str) -> DataFrame:
    """Usable rows, numbered, with their angles to the reference directions; written once."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("_anchor"))
    picked = usable.orderBy(F.xxhash64("vec_id", "embedding")).limit(PICKED_FROM).select("embedding").toArrow()["embedding"]
    widest = max(picked.combine_chunks().value_lengths().to_pylist(), default=0)
    directions = spread_directions(matrix(picked, widest))

    @F.arrow_udf("array<float>")
    def angles(embedding: pa.Array) -> pa.Array:
        width = max([widest, *embedding.value_lengths().to_pylist()])
        rows = angles_to(matrix(embedding, width), np.pad(directions, ((0, 0), (0, width - widest))))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), rows.ravel())

    return stored(usable.withColumn("angles", angles("embedding")).withColumn("_row", F.monotonically_increasing_id()), "angles")


def ranked(rows: DataFrame, keys: list[str], score: str, row_id: str, k: int, out: str) -> DataFrame:
    """The ``k`` best rows of each group, numbered from 1; equal scores go to the smaller id."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))
    return rows.withColumn(out, place).where(F.col(out) <= k)


def embedding_negatives(spark: SparkSession, data_dir: str, every: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of every ``every``-th embedding by id, on vectors scaled and rounded down to whole numbers.

    Every seventh row first moves to the next label, so that there are
    neighbours that share a topic but not a label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", moved.alias("label"), F.when(finite, whole).alias("embedding"))
    return hard_negatives(vectors, f"vec_id % {every} = 0").withColumns(
        {c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
