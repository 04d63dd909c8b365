"""The next text by descending id, with ties, missing ids and a single row."""

from __future__ import annotations

import pytest

from tidemark.llm.neighbours import with_next_text


@pytest.mark.parametrize("ids", [list(range(0, 500, 3)), [7], [1, 2**40, -5], [3, 3, 3, 1], [None, 4, 9]])
def test_next_text_is_that_of_the_next_smaller_id(spark, ids):
    rows = [(i, f"t{n}") for n, i in enumerate(ids)]
    found = with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(r["text"] for r in found) == sorted(t for _, t in rows)
    following = {r["text"]: r["next_text"] for r in found}
    # Going on from text to text passes every row once and comes back.
    way, text = [], max(rows, key=lambda r: (r[0] is not None, r[0] or 0))[1]
    for _ in rows:
        way.append(text)
        text = following[text]
    assert sorted(way) == sorted(t for _, t in rows)
    by_text = {t: i for i, t in rows}
    order = [by_text[t] for t in way if by_text[t] is not None]
    assert sum(a < b for a, b in zip(order, order[1:] + order[:1])) <= 1  # ids only rise where the circle closes
