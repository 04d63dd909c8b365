"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and works on all
of them; its output is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import languages, packing, quality, simhash
from tidemark.llm.vocabularies import tokenizer_text
from tidemark.llm.workfiles import stored
from tidemark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows; those that it rejects go.

    Where no document names its language, none can be judged and all stay.
    """
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs
    return docs.where(~languages.language_column("text", model)["rejected"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their likeness to text labelled good."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of token sequences."""
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality selection", good_quality),
    ("near-duplicate removal", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
