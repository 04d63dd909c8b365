"""Quality selection by importance resampling over hashed n-gram models.

Generative models count hashed words and word pairs: over documents labelled
good, and over the whole raw corpus.  The logarithm of their ratio, averaged
over a document's n-grams, is its importance weight.  Documents are then drawn
without replacement by Gumbel top-k: every weight gets a noise of its own and
the k largest sums stay.  k is the number of documents that weigh at least as
much as the boundary between good and bad labelled ones.

The documents are dealt into two halves.  Each half's good documents make a
model, and the two weights of a document are averaged.  So every labelled
document is fitted on, and every one also places the boundary, with its weight
in the model of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import ragged
from tidemark.llm.bpe import powers
from tidemark.llm.workfiles import stored
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

BUCKETS = 1 << 15
BLOCK_BYTES = 1 << 21
# Counts added to each bucket, so that unseen n-grams have a probability.
SMOOTHING = 1.0
# Scale of the Gumbel noise next to the weights (logarithms of probability ratios per n-gram).
NOISE = 0.002
# Labelled documents whose weights lie this close are not parted by the boundary; far less than the noise.
FINEST = 0.0001


def byte_kinds() -> np.ndarray:
    """0 for white space and control bytes, 1 for letters, digits and bytes outside ASCII, 2 for punctuation."""
    return np.array([0 if b <= 32 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and how many of them lie before the end of each text.

    Words and runs of punctuation are separate tokens.  Each token gives two
    buckets: itself, and the pair with the token before it in its text; all
    immediate repetitions share one bucket.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = byte_kinds()[raw]
    start = np.ones(len(raw) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    start[offsets] = True
    starts = np.flatnonzero(start[:-1])
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    hashed = np.add.reduceat((raw + np.uint64(1)) * powers(int(place.max()) + 1)[place], starts)
    token = kind[starts] > 0
    starts, hashed = starts[token], hashed[token]
    before = np.append(np.uint64(0), hashed[:-1])
    upto = np.searchsorted(starts, offsets)
    before[upto[:-1][np.diff(upto) > 0]] = 0
    pair = (before * np.uint64(3) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) ^ hashed
    pair[before == hashed] = 0  # a repeated token, whichever it is
    both = np.column_stack([hashed, pair])
    both = (both ^ both >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (both >> np.uint64(64 - 15)).astype(np.int64).ravel(), 2 * upto


@dataclass
class QualityModel:
    """Log ratios by half and bucket, and the weight that parts good from bad."""

    log_ratios: np.ndarray
    boundary: float = 0.0

    def weights(self, texts: pa.Array) -> np.ndarray:
        """Mean log ratio over the n-grams of each text (rows) in the model of each half (columns)."""
        raw, offsets = ragged.text_bytes(texts)
        out = [np.zeros((0, 2))]
        for a, b in ragged.blocks(offsets, BLOCK_BYTES):
            bucket, upto = grams(raw[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
            size = np.diff(upto)
            # Added up text by text, so that a weight does not depend on the texts beside it.
            text = np.repeat(np.arange(b - a), size)
            total = [np.bincount(text, ratio[bucket], minlength=b - a) for ratio in self.log_ratios]
            out.append(np.column_stack(total) / np.maximum(1, size)[:, None])
        return np.concatenate(out)


def corpus_counts(docs: DataFrame) -> np.ndarray:
    """Bucket counts over the texts whose ``good_half`` is 0, is 1 and is null (rows)."""
    ship_by_value()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 * BUCKETS, np.int64)
        for batch in batches:
            raw, offsets = ragged.text_bytes(batch["text"])
            first = batch["good_half"].fill_null(2).to_numpy() * BUCKETS
            for a, b in ragged.blocks(offsets, BLOCK_BYTES):
                bucket, upto = grams(raw[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                counts += np.bincount(bucket + np.repeat(first[a:b], np.diff(upto)), minlength=3 * BUCKETS)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts[cell])], ["cell", "count"])

    found = docs.select("text", "good_half").mapInArrow(per_task, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(3 * BUCKETS)
    out[found["cell"].to_numpy()] = found["count"].to_numpy()
    return out.reshape(3, BUCKETS)


def labelled_ids(labels: DataFrame) -> DataFrame:
    """Every labelled id, and whether it is ``good``: all its labels say quality 1."""
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(F.col("quality") == 1).alias("good"))


def fit_ratios(docs: DataFrame, known: DataFrame) -> np.ndarray:
    """Log ratio of good documents to all by half and bucket; 0 where no document is labelled good."""
    marked = docs.join(known, "doc_id", "left").select("text", F.when(F.col("good"), half_of_document()).alias("good_half"))
    counts = corpus_counts(marked)
    raw, good = counts.sum(axis=0), counts[:2]
    # A half without good documents takes those of the other.
    good = np.where(good.any(axis=1, keepdims=True), good, good.sum(axis=0) if good.any() else raw) + SMOOTHING
    raw = raw + SMOOTHING
    return np.log(good / good.sum(axis=1, keepdims=True)) - np.log(raw / raw.sum())


def half_of_document() -> Column:
    """Half that a document is dealt into, by its id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2))


def weight_column(text: Column | str, model: QualityModel) -> Column:
    """Importance weight of a text column: mean log ratio over its n-grams; 0 for null and empty texts."""
    ship_by_value()

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        return pa.array(model.weights(texts).mean(axis=1))

    return weight(text)


def weights_column(text: Column | str, model: QualityModel) -> Column:
    """Struct of the importance ``weight`` and of the weight ``unseen`` in the model that the document is not part of."""
    ship_by_value()

    @F.arrow_udf("weight double, unseen double")
    def weights(texts: pa.Array, half: pa.Array) -> pa.Array:
        found = model.weights(texts)
        unseen = found[np.arange(len(found)), 1 - half.to_numpy()]
        return pa.StructArray.from_arrays([pa.array(found.mean(axis=1)), pa.array(unseen)], ["weight", "unseen"])

    return weights(text, half_of_document())


def best_boundary(weighed: DataFrame) -> float:
    """Weight that parts good from bad with the fewest errors, a lost good document counting ten times.

    ``weighed`` has ``unseen`` and ``good``; rows where ``good`` is null take no
    part.  The driver receives counts by steps of ``FINEST``, however many
    documents there are.
    """
    steps = weighed.where("good is not null").groupBy(F.floor(F.col("unseen") / FINEST).alias("step")).agg(
        F.min("unseen").alias("least"), F.max("unseen").alias("most"),
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("step").toPandas()
    good, bad = steps["good"].to_numpy(), steps["bad"].to_numpy()
    if not good.any():
        return 0.0
    if not bad.any():
        return float(steps["least"].iloc[0])
    errors = 10 * np.append(0, np.cumsum(good)) + np.append(np.cumsum(bad[::-1])[::-1], 0)
    least = np.flatnonzero(errors == errors.min())
    at = int(least[len(least) // 2])
    if at in (0, len(steps)):
        return float(steps["least"].iloc[0] if at == 0 else steps["most"].iloc[-1])
    return float((steps["most"].iloc[at - 1] + steps["least"].iloc[at]) / 2)


def noisy(weight: Column | str) -> Column:
    """Weight plus Gumbel noise drawn from a hash of the document's id."""
    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (F.col(weight) if isinstance(weight, str) else weight) - NOISE * F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The ``k``-th largest value of the one column, over sorted ranges of which only one is ranked."""
    name = values.columns[0]
    if k < 1:
        return None
    ranges = stored(values.repartitionByRange(F.desc(name)).withColumn("_range", F.spark_partition_id()), "ranked")
    for r in ranges.groupBy("_range").count().orderBy("_range").collect():
        if k <= r["count"]:
            number = F.row_number().over(Window.partitionBy("_range").orderBy(F.desc(name)))
            return ranges.where(F.col("_range") == r["_range"]).withColumn("_n", number).where(F.col("_n") == k).first()[name]
        k -= r["count"]
    return None


def select_documents(docs: DataFrame, labels: DataFrame) -> tuple[QualityModel, float | None, DataFrame]:
    """Fit the models on all labelled documents and draw the documents to keep.

    Returns the model, the smallest noisy weight that is kept (null: none is)
    and a table of ``doc_id``, ``weight`` and ``key`` for every document.
    Documents whose keys tie at the limit all stay.  Where no document is
    labelled good, nothing tells documents apart: all weigh 0 and stay.
    """
    # There may be as many labels as documents, so they meet in a shuffle; hashing the labels spares sorting the texts.
    known = stored(labelled_ids(labels), "labelled").hint("shuffle_hash")
    model = QualityModel(fit_ratios(docs, known))
    found = docs.select("doc_id", weights_column("text", model).alias("_w")).select("doc_id", "_w.*")
    weighed = stored(found.join(known, "doc_id", "left").withColumn("key", noisy("weight")), "quality")
    model.boundary = best_boundary(weighed)
    keep = weighed.where(F.col("weight") >= model.boundary).count()
    return model, kth_largest(weighed.select("key"), keep), weighed.select("doc_id", "weight", "key")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents, with the columns of ``docs``."""
    model, least, _ = select_documents(docs, labels)
    return docs.where(noisy(weight_column("text", model)) >= least) if least is not None else docs.limit(0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is kept."""
    _, least, weighed = select_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return weighed.withColumn("kept", F.coalesce(F.col("key") >= F.lit(least), F.lit(False)))
