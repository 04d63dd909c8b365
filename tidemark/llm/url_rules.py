"""Allow and block rules for URLs, applied by a sort-merge range join.

A host read backwards (``com.example.www.``) turns "this host and all its
subdomains" into an interval of sorted keys, and those intervals are nested
or apart.  Addresses and rules are dealt out by ranges of that key; each task
sweeps its range in order and keeps a stack of the rule hosts that are open
at the current address.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.workers import ship_by_value

# Keys drawn to place the range boundaries, about so many, and how much of each is used; they only balance the tasks.
BOUNDARY_SAMPLE, BOUNDARY_LETTERS = 20_000, 200
ROWS_PER_RANGE = 200_000
AFTER_ALL = "\U0010ffff"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty where it is null or has no ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, HOST_AND_PATH, 2)


def host_key(host: Column | str) -> Column:
    """Host with its labels reversed and a closing dot, so that a domain's key begins those of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(urls: Iterable[tuple[str, str]], rules: Iterable[tuple[str, str, int]]) -> list[int]:
    """For each (key, path) in key order, the number of its longest rule, or -1.

    ``rules`` are (key, path, number) in key order; of equally long rules the
    one with the longer host wins.
    """
    rules = [*rules]
    open_hosts: list[tuple[str, dict[str, int], list[int]]] = []
    found, at = [], 0
    for key, path in urls:
        while at < len(rules) and rules[at][0] <= key:
            rule_key, rule_path, number = rules[at]
            while open_hosts and not rule_key.startswith(open_hosts[-1][0]):
                open_hosts.pop()
            if not open_hosts or open_hosts[-1][0] != rule_key:
                open_hosts.append((rule_key, {}, []))
            _, paths, lengths = open_hosts[-1]
            paths[rule_path] = number
            if len(rule_path) not in lengths:
                lengths.append(len(rule_path))
                lengths.sort(reverse=True)
            at += 1
        while open_hosts and not key.startswith(open_hosts[-1][0]):
            open_hosts.pop()
        best = (-1, -1, -1)
        for rule_key, paths, lengths in open_hosts:
            fits = next((n for n in lengths if path[:n] in paths and n <= len(path)), None)
            if fits is not None:
                best = max(best, (len(rule_key) + fits, len(rule_key), paths[path[:fits]]))
        found.append(best[2])
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains where the URL's path starts with the rule's; the
    longest rule text (host and path) wins, then the longer host.  Without a
    fitting rule ``rule`` is null and ``verdict`` is ``default``.  Of rules
    with the same host and path the greatest verdict counts (``block`` over
    ``allow``).  Rules with a null part are ignored; columns of ``pages`` named
    like the added ones are replaced.
    """
    ship_by_value()
    host, path = host_and_path(url)
    keyed = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict").withColumn("_key", host_key("host"))
    ruled = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")).withColumn("_key", host_key("host"))

    full = F.concat("_key", F.lit("\0"), "path")
    count = pages.count()
    sample = keyed.where(F.rand(7) < BOUNDARY_SAMPLE / max(1, count)).select(F.substring(full, 1, BOUNDARY_LETTERS).alias("k"))
    drawn = np.array(sorted(r["k"] for r in sample.collect()) or [""], object)
    ranges = max(count // ROWS_PER_RANGE, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    bounds = drawn[np.linspace(0, len(drawn) - 1, ranges + 1).astype(int)[1:-1]]

    @F.arrow_udf("int")
    def range_of_url(keys: pa.Array, salt: pa.Array) -> pa.Array:
        # A key that fills several ranges alone is dealt out among them.
        k = np.array(keys.to_pylist(), object)
        low, high = (np.searchsorted(bounds, k, side) for side in ("left", "right"))
        return pa.array((low + salt.to_numpy() % (high - low + 1)).astype(np.int32))

    @F.arrow_udf("array<int>")
    def ranges_of_rule(keys: pa.Array) -> pa.Array:
        return pa.array([list(range(np.searchsorted(bounds, k, "left"), np.searchsorted(bounds, k + AFTER_ALL, "right") + 1))
                         for k in keys.to_pylist()], pa.list_(pa.int32()))

    left = keyed.withColumn("_range", range_of_url(full, F.monotonically_increasing_id()))
    right = ruled.withColumn("_range", F.explode(ranges_of_rule("_key")))
    names = [c for c in keyed.columns if c != "_key"]
    schema = StructType([StructField(f.name, f.dataType) for f in keyed.select(*names).schema]
                        + [StructField(name, StringType()) for name in ("rule", "verdict")])

    def per_range(urls: pa.Table, given: pa.Table) -> pa.Table:
        urls, given = urls.sort_by([("_key", "ascending")]), given.sort_by([("_key", "ascending")])
        number = sweep(zip(urls["_key"].to_pylist(), urls["path"].to_pylist()),
                       zip(given["_key"].to_pylist(), given["path"].to_pylist(), range(len(given))))
        text = [h + p for h, p in zip(given["host"].to_pylist(), given["path"].to_pylist())]
        verdict = given["verdict"].to_pylist()
        out = urls.select(names)
        out = out.append_column("rule", pa.array([text[i] if i >= 0 else None for i in number], pa.string()))
        return out.append_column("verdict", pa.array([verdict[i] if i >= 0 else default for i in number], pa.string()))

    return left.groupBy("_range").cogroup(right.groupBy("_range")).applyInArrow(per_range, schema)
