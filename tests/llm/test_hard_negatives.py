"""Hard negatives against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import hard_negatives
from tillpoint.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, angles int"


def over_all_pairs(rows, anchors, positives=5, negatives=3):
    ids, labels = (np.array([row[at] for row in rows]) for at in (0, 1))
    whole = np.floor(256 * np.array([row[2] for row in rows])).astype(np.int64)
    found = []
    for own in np.flatnonzero([row in anchors for row in ids.tolist()]):
        scores = whole @ whole[own]
        order = np.lexsort((ids, -scores))
        near = [at for at in order if labels[at] == labels[own] and at != own][:positives]
        for positive in near:
            top = int(scores[positive])
            fits = [at for at in order if labels[at] != labels[own] and 50 * top <= 100 * scores[at] <= 95 * top]
            for rank, at in enumerate(fits[:negatives], 1):
                found.append((int(ids[own]), int(ids[positive]), rank, int(ids[at]), top, int(scores[at])))
    return sorted(found)


def clustered(count, size=12, spread=0.3, seed=1):
    """Made-up vectors around a few centres, of different lengths, a third of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, size))
    vectors = centres[rng.integers(0, 8, count)] + rng.normal(size=(count, size)) * spread
    vectors *= rng.uniform(0.2, 3, count)[:, None]
    vectors[: count // 3] = vectors[0]
    return [(at, int(rng.integers(0, 4)), vector.tolist(), "x", 0) for at, vector in enumerate(vectors)]


@pytest.mark.parametrize("blocks", [(8192, 8192), (250, 16)])
def test_finds_what_a_search_over_all_pairs_finds(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    rows = clustered(900)
    # A lone label, a zero vector and one whose scores pass 2**53 still take part.
    rows += [(1000, 77, rows[1][2], "x", 0), (1050, 2, [0.0] * 12, "x", 0), (1100, 3, [2.0**18] * 12, "x", 0)]
    odd = [
        (2000, None, [1.0] * 12, "x", 0),
        (2050, 1, None, "x", 0),
        (2100, 1, [float("nan")] * 12, "x", 0),
        (2150, 1, [None] * 12, "x", 0),
        (2200, 1, [], "x", 0),
        (None, 1, [1.0] * 12, "x", 0),
        (2250, 1, [1.0, 2.0], "x", 0),
        (2300, 1, [1e300] * 12, "x", 0),
    ]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = sorted(tuple(row) for row in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect())
    want = over_all_pairs(rows, set(range(0, 1200, 50)))
    assert len(want) > 50 and got == want


def test_windows_out_of_reach_are_not_scored(spark, monkeypatch):
    rows = clustered(4000, spread=0.05)
    references = hard_negatives._unit_references([row[2] for row in rows[-32:]])
    stored = hard_negatives.store_angles(
        spark.createDataFrame(rows, SCHEMA).selectExpr(
            "vec_id id", "bigint(label) label", "transform(embedding, x -> bigint(floor(x * 256))) vector"
        ),
        references,
    ).toArrow()
    block = hard_negatives._Block(stored)
    asked = {name: stored[name].to_numpy()[-1:] for name in ("id", "label", "norm")}
    asked |= {name: hard_negatives._matrix(stored[name])[-1:] for name in ("vector", "angles")}
    scored = []
    monkeypatch.setattr(block, "scores", lambda *given, own=block.scores: scored.append(len(given[2])) or own(*given))
    assert len(list(block.nearest_of_label(asked, 5))[0][0]) == 5
    assert 5 <= scored[0] < len(rows) / 2
    least, most = hard_negatives.score_bounds(asked["angles"], asked["norm"], block.windows)
    exact = (block.vectors @ asked["vector"][0])[None, :]
    assert (least[:, block.window] <= exact).all() and (exact <= most[:, block.window]).all()


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 50 == 0).collect() == []
