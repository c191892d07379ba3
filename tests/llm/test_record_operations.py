"""Small made-up tables with odd rows, compared with plain Python versions."""

import numpy as np
import pytest

from tillpoint.llm.chat_snapshots import render_maximal
from tillpoint.llm.prefix_forest import nearest_neighbours
from tillpoint.llm.source_mixing import earliest_deadline_slots, mix_sources
from tillpoint.llm.url_rules import UrlRule, judge_urls


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chat turns: 2 and 3 begin 1, 4 equals 1, 5 differs in a role, 6 has nulls.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(1, i, *t) for i, t in enumerate(turns)] + [(4, i, *t) for i, t in enumerate(turns)]
    rows += [(2, 0, *turns[0]), (3, 0, *turns[0]), (3, 1, *turns[1]), (3, 1, *turns[1])]
    rows += [(5, 0, "system", "hi"), (6, None, None, None), (None, 0, "user", "lost")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.part, r.turns, r.text) for r in render_maximal(chats).collect()}
    assert set(got) == {1, 5, 6}
    assert got[1] == (0, 3, "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns))
    assert got[6] == (0, 1, "<|im_start|>unknown\n<|im_end|>\n")
    assert render_maximal(chats.limit(0)).count() == 0


def test_long_conversation_is_rendered_in_parts(spark):
    chats = spark.range(2500).selectExpr("7L conv_id", "int(id) turn", "'user' role", "string(id) text")
    assert sorted((r.part, r.turns) for r in render_maximal(chats).collect()) == [(0, 1000), (1, 1000), (2, 500)]


def test_neighbours_are_mostly_the_true_ones_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id > 9000"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 600, 50))
    assert [v for v, _ in got[150]] == [100, 101, 102, 103, 104]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for query, near in got.items():
        cosine = unit @ unit[query]
        assert [s for _, s in near] == pytest.approx([cosine[v] for v, _ in near])
        cosine[query] = -2
        order = np.lexsort((np.arange(600), -np.round(cosine, 12)))[:5]
        found += len(set(order) & {v for v, _ in near})
    assert found >= 0.9 * 5 * len(got)
    assert nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_longest_rule_decides(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("a.org", "/x/1", "block"), UrlRule("a.org", "", "allow")]
    urls = {
        "http://A.org/x/12?q=/": ("a.org", "/x/12", "a.org/x/1", "block"),
        "http://b.a.org/x/2#t": ("b.a.org", "/x/2", "a.org", "allow"),
        "https://ba.org/x/1": ("ba.org", "/x/1", "org/", "allow"),
        "http://ba.org?x": ("ba.org", "", None, "block"),
        "no scheme": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(table, rules, default="block").orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


@pytest.mark.parametrize(
    ("blocks", "weights"),
    [
        ([11000, 6000, 2980, 20], [0.55, 0.3, 0.149, 0.001]),
        ([9000, 40, 1, 7000, 300], [0.2, 0.2, 0.1, 0.3, 0.2]),
        ([500] * 30, (np.arange(30) + 1) ** 0.7),
    ],
)
def test_every_source_stays_within_a_block_of_its_target(blocks, weights):
    blocks, weights = np.array(blocks), np.array(weights, dtype=float)
    slots = earliest_deadline_slots(blocks, weights).sort_values("slot")
    assert slots["slot"].tolist() == list(range(blocks.sum()))
    read, target = np.zeros(len(blocks)), np.zeros(len(blocks))
    for source, block in zip(slots["source"], slots["block"]):
        assert block == read[source]
        read[source] += 1
        # Targets grow by weight; what a source can't take any more goes to the others.
        rest = 1.0
        while rest > 1e-12:
            left = blocks - target > 1e-9
            if not left.any():
                break
            pace = np.where(left, weights, 0) / weights[left].sum()
            step = min(rest, ((blocks - target)[left] / pace[left]).min())
            target += pace * step
            rest -= step
        assert np.abs(read - target).max() < 1 + 1e-6


def test_every_document_has_a_place_in_a_slot_of_its_source(spark):
    rows = [(i, "x" * (i % 7 * 30_000) if i % 5 else None, [None, "a", "b"][i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "'x' _mix_id", "'y' _source", "'z' mix_slot")
    mixed = mix_sources(docs, {"a": 3, "b": 1}).collect()
    assert {(r._mix_id, r._source) for r in mixed} == {("x", "y")}
    assert sorted(r.doc_id for r in mixed) == list(range(60))
    owners = {}
    for r in mixed:
        owners.setdefault(r.mix_slot, set()).add(r.source)
    assert all(len(sources) == 1 for sources in owners.values())
    assert mix_sources(docs.limit(0)).count() == 0
