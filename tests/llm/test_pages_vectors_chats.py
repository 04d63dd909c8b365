"""Page extraction, vector search and tool-call chats on small made-up rows."""

from __future__ import annotations

import json
from time import monotonic

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import vector_search
from tidemark.llm.page_text import extract_pages, fit_pages, parse
from tidemark.llm.tool_calls import fault, format_chats, link_calls
from tidemark.llm.vector_search import Pivots, best_matches, score_bounds, top_k


def page(i: int, marked: bool = True) -> str:
    """A made-up page; the main text is marked for learning."""
    mark = ' data-main="yes"' if marked else ""
    tag = ("article", 'div class="post"', "main")[i % 3]
    menu = "".join(f'<li><a href="/{k}">item {k}</a>' for k in range(3 + i % 4))
    body = "".join(f"<p>Paragraph {k} of text {i} &amp; more, <b>with</b>\n emphasis." for k in range(1 + i % 5))
    return (f"<!DOCTYPE html><title>t</title><script>var a='<p>no</p>';</script><nav><ul>{menu}</ul></nav><div class=ad>Buy {i} now</div>"
            f"<{tag}{mark}><h1>Title {i}</h1>{body}</{tag.split()[0]}><footer>&copy; site {i}</footer>")


def test_main_text_of_unseen_pages(spark):
    model = fit_pages(page(i) for i in range(60))
    rows = [(i, "u", page(i, False)) for i in range(60, 80)]
    odd = [(100, None, None), (101, "u", ""), (102, "u", "</p></div><<a b='"), (103, "u", "<div>" * 3000 + "deep")]
    found = {r["page_id"]: r for r in extract_pages(spark.createDataFrame(rows + odd, "page_id long, url string, html string"), model).collect()}
    for i, _, _ in rows:
        want = [f"Title {i}"] + [f"Paragraph {k} of text {i} & more, with emphasis." for k in range(1 + i % 5)]
        assert found[i]["text"] == "\n\n".join(want) and found[i]["n_chars"] == len(found[i]["text"])
    assert found[100]["text"] == found[101]["text"] == "" and len(found) == 24


def test_broken_markup_is_read_like_a_browser():
    blocks = parse("a<p>b<br>c<p>d<li>e<!-- x <p> --><td>f &lt;g&gt;<style>p{}</style><textarea><p>no</textarea> h").blocks
    assert [text for _, text in blocks] == ["a", "b c", "d", "e", "f <g> h"]


@pytest.mark.parametrize("tag", ["button", "select", "object", "svg", "template", "iframe", "noscript"])
def test_unclosed_hidden_elements_end_with_their_parent(tag):
    def blocks(source):
        return [text for _, text in parse(source).blocks]

    assert blocks(f"<body><div><{tag}>Menu<div>x</div></div><p>One</p><{tag}>y</{tag}><p>Two</p></body>") == ["One", "Two"]
    assert blocks(f"<p>One <{tag}><div>x</div><li>y</{tag}> two</p>") == ["One two"]


def test_top_k_of_no_vectors_is_empty(spark):
    assert top_k(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"), "true", 3).collect() == []


@pytest.mark.parametrize("candidates,queries", [(8192, 1024), (90, 11)])
def test_top_k_equals_brute_force(spark, monkeypatch, candidates, queries):
    monkeypatch.setattr(vector_search, "CANDIDATES", candidates)
    monkeypatch.setattr(vector_search, "QUERIES", queries)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    rows = [(int(i), v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(700, None, 1), (710, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (720, [float("nan")] * 6, 1), (730, [1.0, 2.0], 1), (10, vectors[10].tolist(), 1)]
    found = top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int"), "vec_id % 10 = 0", 7).collect()
    every = np.vstack([vectors, vectors[10]])
    ids = np.append(np.arange(700), 10)
    want = []
    for at in (i for i, name in enumerate(ids) if name % 10 == 0):
        score = every @ every[at]
        best = [j for j in np.lexsort((ids, -score)) if j != at][:7]
        want += [(int(ids[at]), n + 1, int(ids[j]), float(score[j])) for n, j in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_pivots_leave_most_clustered_vectors_out_and_lose_no_match():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 20, (12, 16))
    points = np.round(centres[rng.integers(0, 12, 3000)] + rng.normal(0, 1, (3000, 16)))
    column = pa.array(points.tolist())
    pivots = Pivots(pa.chunked_array([column[:500]]), (points ** 2).sum(axis=1).max())
    table, own, floors = pivots.of_candidates(column).T, pivots.of_queries(column[:40]), pivots.floors(column[:40], 10)
    ids, evaluated = np.arange(3000), 0
    for i in range(40):
        exact = points @ points[i]
        bounds = score_bounds(table, own[i], exact[i], pivots.reach)
        assert (bounds >= exact).all()
        bounds[i] = exact[i] = -np.inf
        best, scores, count = best_matches(points[i], points, ids, bounds, 10, floors[i])
        assert best.tolist() == np.lexsort((ids, -exact))[:10].tolist() and np.array_equal(exact[best], scores)
        evaluated += count
    assert evaluated < 40 * 3000 / 2


# Made-up chat turns and tool calls.
SCHEMAS = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}},
           "join": {"type": "object", "properties": {"parts": {"type": "array", "items": {"type": "string"}}}, "additionalProperties": False}}
CALLS = [
    (1, 1, "a", "find", '{"q": "ü", "n": 2}'), (1, 1, "b", "join", '{"parts": [{"$ref": "a"}, "x"]}'), (1, 2, "c", "join", '{"parts": [{"$ref": "b"}]}'),
    (1, 3, "d", "find", '{"n": 0}'), (1, 3, "e", "nothing", "{}"), (1, 3, "f", "find", "{q"), (1, 4, "g", "join", '{"parts": [{"$ref": "h"}]}'),
    (1, 4, "h", "join", '{"parts": [{"$ref": "g"}]}'), (1, 5, "i", "find", '{"q": "late"}'), (1, 1, "a", "find", '{"q": "ü", "n": 2}'),
    (1, 6, "a", "find", '{"q": "again"}'), (None, 1, None, "find", '{"q": "x"}'), (2, 1, "a", "find", None),
]
RESULTS = [(1, i, f"result {i}") for i in "abcdefgh"] + [(3, "z", "lost"), (2, "a", None)]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame(RESULTS, "conv_id long, call_id string, content string")
    found = {(r["conv_id"], r["call_id"], r["turn"]): (r["level"], r["problem"]) for r in link_calls(calls, results, SCHEMAS).collect()}
    assert found == {
        (1, "a", 1): (0, None), (1, "b", 1): (1, None), (1, "c", 2): (2, None), (1, "d", 3): (0, "arguments.q is missing"), (1, "e", 3): (0, "unknown tool"),
        (1, "f", 3): (0, "arguments are not JSON"), (1, "g", 4): (None, "circular references"), (1, "h", 4): (None, "circular references"),
        (1, "i", 5): (0, "call without a result"), (1, "a", 6): (None, "repeated id"), (None, None, 1): (None, "call without an id"),
        (2, "a", 1): (0, "arguments are not JSON"), (3, "z", None): (None, "result without a call"),
    }
    messages = spark.createDataFrame([(1, 1, "user", "hi \"ü\""), (1, 0, None, None)], "conv_id long, turn int, role string, text string")
    chat = format_chats(messages, calls, results, SCHEMAS).where("problem is null").collect()
    chat.sort(key=lambda r: (r["turn"], r["level"], r["call_id"] or "", r["part"]))
    assert chat[1]["message"] == '{"content":"hi \\"ü\\"","role":"user"}'
    assert chat[2]["message"] == ('{"role":"assistant","tool_calls":[{"function":{"arguments":"{\\"n\\":2,\\"q\\":\\"ü\\"}","name":"find"},"id":"a","type":"function"}]}')
    assert [json.loads(r["message"]).get("tool_call_id") for r in chat[2:]] == [None, "a", None, "b", None, "c"]
    assert format_chats(messages.limit(0), calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_schema_faults():
    schema = {"type": "object", "properties": {"a": {"enum": [1, 2]}, "b": {"type": "number", "maximum": 3}}}
    assert fault({"a": 1, "b": 2.5, "c": None}, schema) is None
    assert fault({"a": 3}, schema) == "arguments.a is not one of the allowed values"
    assert fault({"b": True}, schema) == "arguments.b is not of type number"
    assert fault([], schema) == "arguments is not of type object"


@pytest.mark.parametrize("arguments, problem", [
    ('{"topic":"\\ud83d"}', "arguments hold half a character"),
    ('{"topic":' + "[" * 100_000 + "]" * 100_000 + "}", "arguments are nested too deeply"),
    ('{"topic":NaN}', "arguments are not JSON"),
    ('{"topic":-Infinity}', "arguments are not JSON"),
    ('{"topic":null}', None),
    ('{"topic":"\\ud83d\\ude00"}', None),
    ('{"topic":true}', "arguments.topic is not of type string or null"),
    ('{"topic":1}', "arguments.topic is not of type string or null"),
])
def test_odd_arguments_are_a_problem_of_their_call_alone(spark, arguments, problem):
    """The calls are made up for the test."""
    schemas = {"find": {"type": "object", "properties": {"topic": {"type": ["string", "null"]}}}}
    calls = spark.createDataFrame([(1, 0, "a", "find", arguments), (1, 0, "b", "find", '{"topic":"x"}')],
                                  "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "r"), (1, "b", "r")], "conv_id long, call_id string, content string")
    assert {r["call_id"]: r["problem"] for r in link_calls(calls, results, schemas).collect()} == {"a": problem, "b": None}


@pytest.mark.parametrize("page, blocks", [
    ("<p>text</p>" + "<a " * 350_000, ["text", " ".join(["<a"] * 350_000)]),
    ("<p>a</p><!-- hidden <p>b</p>", ["a"]),
    ("<p>a</p>b <!-- hidden", ["a", "b"]),
    ("a <b", ["a <b"]),
])
def test_markup_that_never_ends_is_read_in_one_go(page, blocks):
    start = monotonic()
    assert [text for _, text in parse(page).blocks] == blocks
    assert monotonic() - start < 5
