"""The next row of a table in the order of its ids, found without sorting the whole table in one task.

Ranges of ``doc_id`` each get the first document of the range after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next smaller ``doc_id``; the smallest gets the largest one's."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000), F.max("doc_id")).first()
    heads = sorted({*(found[0] or ()), found[1]} - {None}, reverse=True) or [0]
    last = len(heads) - 1
    upto = F.size(F.filter(F.array(*map(F.lit, heads)), lambda head: head >= F.col("doc_id")))
    part = F.when(F.col("doc_id").isNull(), last).otherwise(upto - 1)
    # The first document of each range also closes the range before it.
    own = F.struct(part.alias("part"), F.lit(0).alias("ahead"))
    before = F.struct(F.when(part == 0, last).otherwise(part - 1).alias("part"), F.lit(1).alias("ahead"))
    is_head = F.coalesce(F.array_contains(F.array(*map(F.lit, heads)), F.col("doc_id")), F.lit(False))
    dealt = docs.withColumn("_p", F.explode(F.when(is_head, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("_p.part").orderBy("_p.ahead", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("_p.ahead = 0").drop("_p")
