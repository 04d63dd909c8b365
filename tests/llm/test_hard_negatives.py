"""Hard negatives against scoring every pair, and angular bounds against true scores."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import hard_negatives as H

DDL = "vec_id long, label int, embedding array<double>, rank string"


def plain_negatives(rows, is_anchor, positives=5, negatives=5, percent=80):
    usable = [(i, label, v) for i, label, v, *_ in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for n, (anchor, own, vector) in enumerate(usable):
        if is_anchor(anchor):
            scored = [(-sum(a * b for a, b in zip(vector, v)), i, label) for m, (i, label, v) in enumerate(usable) if m != n]
            for score, positive in sorted((s, i) for s, i, label in scored if label == own)[:positives]:
                hard = sorted((s, i) for s, i, label in scored if label != own and percent * -score <= 100 * -s <= 100 * -score)
                found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(hard[:negatives], 1)]
    return sorted(found)


def made_up_vectors(seed, count, width):
    """Whole-number vectors around a few centres, with copies, zero vectors and one frequent label."""
    draw = np.random.default_rng(seed)
    centres = draw.integers(-40, 40, (6, width))
    rows = [(i, int(draw.choice([0, 0, 0, 1, 2, 3])), (centres[draw.integers(6)] + draw.integers(-25, 25, width)).astype(float).tolist(), "x")
            for i in range(count)]
    return rows + rows[:8] + [(count + i, i % 3, rows[5][2], "copy") for i in range(20)] + [(900 + i, 1, [0.0] * width, "zero") for i in range(3)]


@pytest.mark.parametrize("values", [1 << 19, 300])
def test_result_equals_scoring_every_pair(spark, monkeypatch, values):
    monkeypatch.setattr(H, "VALUES", values)
    odd = [(1000, None, [1.0] * 5, ""), (1005, 1, None, ""), (1010, 1, [None] * 5, ""), (1015, 1, [1.0, float("nan")], ""),
           (1020, 2, [float("inf")] * 5, ""), (1025, 1, [], ""), (1030, 0, [30.0, -20.0], ""), (1035, 77, [1.0] * 5, "")]
    rows = made_up_vectors(1, 150, 5) + odd
    table = spark.createDataFrame(rows, DDL).repartition(4)
    found = H.hard_negatives(table, "vec_id % 5 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain_negatives(rows, lambda i: i % 5 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_tables_without_anchors_or_rows_give_nothing(spark):
    table = spark.createDataFrame(made_up_vectors(2, 20, 3), DDL)
    assert H.hard_negatives(table, "vec_id < 0").collect() == []
    assert H.hard_negatives(table.limit(0), "true").collect() == []
    assert H.hard_negatives(table.where("label = 1"), "true").collect() == []


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([1, 1e-3, 1e5]))
def test_bounds_hold_for_any_vectors(seed, width, size):
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(40, width)).round(1) * size
    rows[5:10] = rows[0] * 3
    rows[10] = 0
    directions = H.spread_directions(rows, 6)
    angles = H.angles_to(rows, directions)
    for i in (0, 7, 10, 20):
        low, high = H.score_bounds(np.ascontiguousarray(angles.T), H.norms(rows), angles[i], H.norms(rows[i: i + 1])[0])
        scores = rows @ rows[i]
        assert (low <= scores).all() and (scores <= high).all()


def test_bounds_rule_out_rows_of_other_directions():
    """Rows close to a few axes: the angles part each axis from the others."""
    draw = np.random.default_rng(0)
    rows = np.eye(8)[draw.integers(0, 8, 400)] * 100 + draw.normal(size=(400, 8))
    angles = H.angles_to(rows, H.spread_directions(rows, 8))
    _, high = H.score_bounds(np.ascontiguousarray(angles.T), H.norms(rows), angles[0], H.norms(rows[:1])[0])
    assert (high >= 0.8 * H.norms(rows[:1])[0] ** 2).mean() < 0.2


def test_embedding_table(spark, small_dir):
    rows = [(r["vec_id"], r["label"] if r["vec_id"] % 7 or r["label"] is None else (r["label"] + 1) % 10,
             [float(np.floor(np.float64(x) * 256)) for x in r["embedding"]]) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    found = H.embedding_negatives(spark, small_dir)
    assert dict(found.dtypes) == {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int", "negative_id": "bigint",
                                  "positive_score": "bigint", "negative_score": "bigint"}
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 100 == 0)
