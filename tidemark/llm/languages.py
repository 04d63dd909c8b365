"""Language identification with averaged subword embeddings and a linear softmax.

A text becomes the average embedding of its hashed byte n-grams, and a linear
layer scores the languages.  Executors count the n-grams of all labelled
documents; the embeddings start from these counts, and both layers are then
trained together by gradient descent, each step over all documents.  Every
language weighs the same, however many documents it has.

The documents are dealt into two halves with a pair of layers each, whose
scores are averaged.  So every document is fitted on, and every document also
calibrates the probabilities, with the layers of the other half.  Probabilities
only weigh the known languages against each other, so a text is rejected by
another measure: how usual its n-grams are in the known languages, next to what
is usual for labelled documents in the counts of the other half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import ragged
from tidemark.llm.workfiles import stored
from tidemark.operators.quantiles import exact_quantile
from tidemark.sources.tables import read_table
from tidemark.workers import ship_by_value

UNKNOWN = "und"
BUCKETS = 1 << 13
GRAMS = (2, 3, 4)
BLOCK_BYTES = 1 << 21
# Steps of gradient descent, and how far the first one moves a layer next to the layer's own size.
STEPS = 4
RATE = 0.1
# Share of labelled documents that may be rejected, and how few documents cannot place that limit.
LOST = 0.001
FEWEST_FOR_LIMIT = 10


def letters_only() -> np.ndarray:
    """Byte table that lower-cases ASCII letters, keeps bytes of other letters and turns the rest into spaces."""
    return np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)]
                    + [*range(128, 256)], np.uint8)


def gram_shares(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: the share of its byte n-grams in each hash bucket."""
    out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    wide = letters_only()[raw].astype(np.uint32)
    word = wide != 32
    # Buckets of the n-grams that start at each byte, counted from 1; 0 stands for none.
    buckets = np.zeros((len(wide), len(GRAMS)), np.int64)
    for k, n in enumerate(GRAMS):
        size = max(0, len(wide) - n + 1)
        gram = np.full(size, n, np.uint32)
        for i in range(n):
            gram = (gram ^ wide[i: i + size]) * np.uint32(0x01000193)
        gram = ((gram ^ gram >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(19)) + np.uint32(1)
        # Grams of only separators say nothing about a language.
        buckets[:size, k] = gram * (word[:size] | word[1: size + 1])
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for k, n in enumerate(GRAMS):
            buckets[max(start, end - n + 1): end, k] = 0
        out[row] = np.bincount(buckets[start:end].ravel(), minlength=BUCKETS + 1)[1:]
    out /= np.maximum(1, out.sum(axis=1, keepdims=True))
    return out


def share_blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Places and n-gram shares of all texts, in blocks that bound the table of shares."""
    raw, offsets = ragged.text_bytes(texts)
    for a, b in ragged.blocks(offsets, BLOCK_BYTES):
        for c in range(a, b, 256):
            d = min(b, c + 256)
            yield slice(c, d), gram_shares(raw[offsets[c]: offsets[d]], offsets[c: d + 1] - offsets[c])


@dataclass
class LanguageModel:
    """Embedding table, linear layer and calibration of a fitted model."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    usual: np.ndarray  # logarithm of each bucket's share in the known languages, next to an even spread
    temperature: float = 1.0
    rejected_below: float = -np.inf

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax(shares @ self.embeddings @ self.weights / self.temperature)

    def familiarity(self, shares: np.ndarray) -> np.ndarray:
        """How usual the n-grams of each text are in the known languages."""
        return shares @ self.usual


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def next_to_even(shares: np.ndarray) -> np.ndarray:
    """Logarithm of bucket shares next to an even spread over all buckets."""
    return np.log(shares * BUCKETS + 0.01)


def summed(docs: DataFrame, languages: list[str], shape: tuple[int, ...], measure: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum over all documents of what ``measure`` gives for the shares, language numbers and halves of a block of them."""
    ship_by_value()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            target = pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type)).to_numpy()
            half = batch["half"].to_numpy()
            for at, shares in share_blocks(batch["text"]):
                total += measure(shares, target[at], half[at])
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell].astype(np.float32))], ["cell", "value"])

    found = docs.select("text", "lang", "half").mapInArrow(per_task, "cell long, value float").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape, np.float32)
    out.flat[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out


def count_languages(docs: DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of documents by half and language, and the sums of their n-gram shares by bucket."""
    def count(shares: np.ndarray, target: np.ndarray, half: np.ndarray) -> np.ndarray:
        kind = np.zeros((len(shares), 2 * len(languages)), np.float32)
        kind[np.arange(len(shares)), half * len(languages) + target] = 1
        return np.column_stack([kind.sum(axis=0), kind.T @ shares]).reshape(2, len(languages), -1)

    counts = summed(docs, languages, (2, len(languages), 1 + BUCKETS), count)
    return counts[..., :1], counts[..., 1:]


def train(docs: DataFrame, languages: list[str], shares: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and linear layer of both halves, by gradient descent over all documents.

    ``shares`` has the mean n-gram shares by half and language, ``importance``
    what a document of each counts for.
    """
    embeddings = next_to_even(shares)
    embeddings = (embeddings - embeddings.mean(axis=1, keepdims=True)).transpose(0, 2, 1).astype(np.float32)
    weights = np.stack([2 * np.eye(len(languages), dtype=np.float32)] * 2)

    def slopes(shares: np.ndarray, target: np.ndarray, half: np.ndarray) -> np.ndarray:
        out = []
        for h in (0, 1):
            x, right = shares[half == h], target[half == h]
            hidden = x @ embeddings[h]
            error = softmax(hidden @ weights[h])
            error[np.arange(len(x)), right] -= 1
            error *= importance[h, right]
            out.append(np.concatenate([x.T @ (error @ weights[h].T), hidden.T @ error]))
        return np.stack(out)

    for step in range(1, STEPS + 1):
        slope = summed(docs, languages, (2, BUCKETS + len(languages), len(languages)), slopes)
        for layer, down in (embeddings, slope[:, :BUCKETS]), (weights, slope[:, BUCKETS:]):
            size, steep = (np.sqrt(np.square(x).sum(axis=(1, 2), keepdims=True)) for x in (layer, down))
            layer -= RATE / np.sqrt(step) * size * down / np.maximum(steep, 1e-30)
    return embeddings, weights


def best_temperature(docs: DataFrame, languages: list[str], embeddings: np.ndarray, weights: np.ndarray, importance: np.ndarray) -> float:
    """Temperature at which each half's layers give the documents of the other half the most likely scores."""
    choices = np.geomspace(0.25, 16, 49)

    def losses(shares: np.ndarray, target: np.ndarray, half: np.ndarray) -> np.ndarray:
        out = np.zeros(len(choices))
        for h in (0, 1):
            right = target[half == h]
            logits = shares[half == h] @ embeddings[1 - h] @ weights[1 - h]
            for i, t in enumerate(choices):
                out[i] -= importance[h, right, 0] @ np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-12)
        return out

    return float(choices[summed(docs, languages, choices.shape, losses).argmin()])


def least_familiarity(docs: DataFrame, usual: np.ndarray) -> float:
    """Familiarity that all but a share ``LOST`` of the documents reach in the counts of the other half."""
    ship_by_value()

    @F.arrow_udf("double")
    def familiarity(texts: pa.Array, half: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, 2)), *(shares @ usual.T for _, shares in share_blocks(texts))])
        return pa.array(found[np.arange(len(found)), 1 - half.to_numpy()])

    seen = stored(docs.select(familiarity("text", "half").alias("familiarity")), "familiarity")
    count, least = exact_quantile(seen, [], "familiarity", LOST).first()
    if count < FEWEST_FOR_LIMIT:
        return -np.inf
    if count * LOST >= 1:
        return least
    # Too few documents do not reach so small a share: the tail is then taken to fall off exponentially.
    middle = exact_quantile(seen, [], "familiarity", 0.5).first()["quantile"]
    return float(middle - (middle - least) * np.log(1 / LOST) / np.log(count))


def fit_languages(labelled: DataFrame, per_language: int | None = None) -> LanguageModel:
    """Fit on all labelled documents, or on about ``per_language`` of each language if that is given.

    ``labelled`` has ``text`` and ``lang``; rows with a null text or language
    are left out.  Executors reduce the texts to sums by n-gram bucket and
    language, so the driver receives no more than the model's own size.  All
    labelled documents place the limit of rejection; with fewer than
    ``FEWEST_FOR_LIMIT`` only texts without letters are rejected.  Without any
    labelled document the model knows no language.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.zeros(BUCKETS))
    # Copies of a text come into the same half.
    known = fitted = known.select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))
    if per_language is not None:
        share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])))[F.col("lang")]
        fitted = known.where(F.pmod(F.xxhash64(F.lit("fitted"), "text"), F.lit(1_000_000)) < 1_000_000 * share)
    number, sums = count_languages(fitted, languages)
    # A language that one half lacks is known there from the other.
    whole = sums.sum(axis=0) / np.maximum(1, number.sum(axis=0))
    shares = np.where(number > 0, sums / np.maximum(1, number), whole)
    importance = 1 / np.maximum(1, number) / len(languages)
    embeddings, weights = train(fitted, languages, shares, importance)
    return LanguageModel(languages, np.concatenate(embeddings, axis=1), np.concatenate(weights) / 2, next_to_even(whole.mean(axis=0)),
                         best_temperature(fitted, languages, embeddings, weights, importance),
                         least_familiarity(known, next_to_even(shares.mean(axis=1))))


def language_column(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (calibrated, 0 to 1) and ``rejected`` for a text column.

    A null text or one without any letter is ``und`` with score 0, and rejected.
    So are, with their best guess and its score, texts whose n-grams are less
    usual in the known languages than those of nearly all labelled documents.
    For a model that knows no language every text is ``und``.
    """
    ship_by_value()

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def language(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts))),
                                               pa.array(np.ones(len(texts), bool))], ["lang_pred", "score", "rejected"])
        found, familiar = [np.zeros((0, len(model.languages)))], [np.zeros(0)]
        for _, shares in share_blocks(texts):
            found.append(model.scores(shares))
            familiar.append(model.familiarity(shares))
        scores = np.concatenate(found)
        lettered = np.array([has_letter(t) for t in texts.to_pylist()], bool)
        best = np.where(lettered, scores.max(axis=1), 0.0) if len(scores) else np.zeros(0)
        names = [model.languages[i] if known else UNKNOWN for i, known in zip(scores.argmax(axis=1), lettered)] if len(scores) else []
        rejected = ~lettered | (np.concatenate(familiar) < model.rejected_below)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best), pa.array(rejected)],
                                          ["lang_pred", "score", "rejected"])

    return language(text)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of all, by a checksum of the id (null: no)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_column("text", model).alias("_l"))
    return found.select("doc_id", "held_out", "_l.*")
