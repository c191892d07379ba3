"""Each stage of the corpus pipeline over made-up documents, and all of them together."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import data_dir

NAMES = [name for name, _ in corpus_pipeline.STAGES]
STAGE = dict(zip(["quality", "lines", "copies", "benchmark", "mix"], (stage for _, stage in corpus_pipeline.STAGES)))


def prose(seed, count=60):
    """Made-up sentences that no other seed gives."""
    rng = np.random.default_rng(seed)
    return " ".join(f"word{n}" for n in rng.integers(0, 10**6, count))


def documents(spark, texts, sources=None):
    sources = sources or ["one"] * len(texts)
    rows = [(at, text, "en", source, len(text or "")) for at, (text, source) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def folder_with(spark, root, **tables):
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string")


def article_on_eight_sites():
    article = "\n".join(prose(seed, 25) for seed in range(5))
    texts = [f"Site number {at} of the press\n{article}" for at in range(8)]
    return article, texts, [f"site{at}" for at in range(8)]


def test_an_article_on_eight_sites_is_kept_once_and_whole(spark, scratch_dir, benchmark):
    article, texts, sites = article_on_eight_sites()
    notice = "All rights reserved by the owners of this site."
    texts += [f"{prose(100 + at)}\n{notice}" for at in range(8)]
    docs = documents(spark, texts, [*sites, *sites])
    folder = folder_with(spark, scratch_dir, benchmark=benchmark)
    for name in ("lines", "copies", "benchmark"):
        docs = STAGE[name](spark, docs, folder)
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert set(kept) == {0, *range(8, 16)}
    assert kept[0].endswith(article)
    assert all(notice not in text for text in kept.values())


def test_quality_stage_drops_documents_like_those_marked_bad(spark, scratch_dir):
    good = [f"The {prose(at, 12)} was seen. It went on, and then it ended." for at in range(40)]
    bad = ["$$ ## 00 !! CLICK >>> " * (1 + at % 4) for at in range(40)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(at, int(at < 40), 0) for at in range(80)], "doc_id long, quality int, toxic int")
    kept = STAGE["quality"](spark, docs, folder_with(spark, scratch_dir, labels=labels))
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(range(40))


def test_line_stage_counts_characters_anew(spark, scratch_dir):
    notice = "All rights reserved by the owners of this site."
    docs = documents(spark, [f"{prose(at)}\n{notice}" for at in range(9)] + [None], [f"site{at}" for at in range(10)])
    rows = STAGE["lines"](spark, docs, scratch_dir).collect()
    assert {row.doc_id: row.text for row in rows} == {at: prose(at) for at in range(9)} | {9: None}
    assert all(row.n_chars == len(row.text or "") for row in rows)


def test_copy_stage_keeps_one_of_each_group(spark, scratch_dir):
    base = prose(1, 200)
    docs = documents(spark, [base, prose(2), base, base.replace("word", "word", 1) + " end", prose(3)])
    assert sorted(row.doc_id for row in STAGE["copies"](spark, docs, scratch_dir).collect()) == [0, 1, 4]


def test_benchmark_stage_drops_documents_with_an_item(spark, scratch_dir, benchmark):
    docs = documents(spark, [prose(1), f"{prose(2)} {prose(900, 30)} {prose(3)}", None])
    folder = folder_with(spark, scratch_dir, benchmark=benchmark)
    assert sorted(row.doc_id for row in STAGE["benchmark"](spark, docs, folder).collect()) == [0, 2]


def test_mixing_stage_keeps_every_document(spark, scratch_dir):
    docs = documents(spark, [prose(at) for at in range(20)], [f"site{at % 3}" for at in range(20)])
    mixed = STAGE["mix"](spark, docs, scratch_dir)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    assert sorted(row.doc_id for row in mixed.collect()) == list(range(20))


def test_all_stages_follow_each_other(spark):
    assert len(NAMES) == 5
    docs = corpus_pipeline.run(spark, data_dir("odd"))
    whole = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    assert 0 < docs.count() == docs.select("doc_id").distinct().count() < whole.count()
