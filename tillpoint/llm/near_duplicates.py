"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

1. Document frequencies of word shingles over the whole corpus. Only shingles
   in at least `COMMON` of the documents weigh less than 1; there are at most
   (mean shingles per document / COMMON) of them, so their table can be
   broadcast at any corpus size.
2. Improved consistent weighted sampling (Ioffe, 2010): each hash function picks
   one (shingle, level) per document, and two documents pick the same one with
   a probability equal to their weighted Jaccard similarity.
3. Samples are banded. Within a bucket, the most central documents are
   compared with all others, which joins most of a group of copies.
4. Where a bucket still spans several classes, shingles that only one of the
   documents has are counted. A document with too many of them can't be similar to any
   other and is left out. Of the rest, those outside the bucket's largest class are
   strays. Blocks of strays meet blocks of the documents that they may still
   resemble, each pair of blocks in one task of bounded size. Every pair of a bucket is
   thus compared, ruled out or already in one class, and no table lists all pairs.
5. All comparisons are exact, on whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.tokens import hashed_words, mix, shingles
from tillpoint.operators.components import connected_components
from tillpoint.session import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Shingles in this share of all documents or more count as common.
COMMON = 0.01
# No shingle weighs less, or the edits in a very large group of copies would
# outweigh the text that the copies share, and bands would miss them.
LEAST_WEIGHT = 0.5
# Counters for finding common shingles; the number is fixed, whatever the corpus.
SLOTS = 1 << 17

# Samples follow the weighted similarity. A pair whose plain similarity is 0.8
# can have a weighted one of only 0.67: where all that it shares has the least
# weight, 0.8 * 0.5 / (0.8 * 0.5 + 0.2). 25 bands of 3 samples miss such a pair
# twice in 10,000 times.
BANDS = 25
ROWS = 3
# Pairs agreeing in fewer samples than this share are not verified: five
# standard deviations below what a weighted similarity of 0.67 gives.
LEAST_AGREEMENT = 0.39

# Most central documents of a bucket, which are compared with all others in it.
HUBS = 3
# Strays and other documents that are compared in one task. A text is sent once
# for each block of strays that it may resemble.
STRAYS = 128
OTHERS = 256

_LEVELS = 1 << 16
_BUCKET = ["band", "key"]
# The tier of documents that have no shingle alone.
_ANY_REACH = 60


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text in order: their text, hash and number of occurrences."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    return texts[at], hashes[at], np.diff(np.append(at, len(hashes)))


def common_shingles(docs: DataFrame, text: str, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the corpus's common shingles and their weights, below 1.

    A weight is ln(documents / documents with the shingle), scaled so that a
    shingle just under the limit for common ones has weight 1.
    """

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, words, bounds in hashed_words(batch.column(0)):
                counts += np.bincount(_slots(shingles(words, bounds, size)[0]), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    texts = docs.select(text)
    total = docs.count()
    least = max(COMMON * total, 2)
    slots = texts.mapInArrow(count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    full = np.zeros(SLOTS, dtype=bool)
    full[[row.slot for row in slots.where(F.col("n") >= least).select("slot").collect()]] = True

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, words, bounds in hashed_words(batch.column(0)):
                hashes, ends = shingles(words, bounds, size)
                kept = full[_slots(hashes)]
                before = np.concatenate([[0], np.cumsum(kept)])
                found.append(_distinct(hashes[kept], before[ends])[1])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    frequent = (
        texts.mapInArrow(count_documents, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .toPandas()
    )
    hashes = frequent["shingle"].to_numpy(np.int64).view(np.uint64)
    shares = frequent["n"].to_numpy(float) / max(total, 1)
    order = np.argsort(hashes)
    return hashes[order], np.clip(np.log(shares[order]) / math.log(COMMON), LEAST_WEIGHT, 1.0)


def _weights(hashes: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    known, weights = common
    if not len(known):
        return np.ones(len(hashes))
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, weights[at], 1.0)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middles of equal steps."""
    x = np.linspace(0.0, 40.0, 1 << 20)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, 1.0 - np.exp(-x) * (1.0 + x), x)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """Consistent weighted samples, one row per hash function and one column per text.

    `starts` holds the first position of each text's shingles; no text is
    empty. Two texts have an equal sample with probability equal to their
    weighted Jaccard similarity.
    """
    quantiles = _gamma_quantiles()
    logs = np.log(quantiles)
    log_weights = np.log(weights)
    low, short = np.uint64(0xFFFFFFFF), np.uint64(_LEVELS - 1)
    out = np.empty((samples, len(starts)), dtype=np.uint64)
    for k in range(samples):
        bits = mix(hashes + np.uint64((k + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        r = quantiles[bits & short]
        beta = ((bits >> np.uint64(32)) & short) / _LEVELS
        level = np.floor(log_weights / r + beta)
        # The shift makes all values positive, so their bits sort as the values do.
        value = logs[(bits >> np.uint64(16)) & short] - r * (level - beta + 1.0) + 4096.0
        pick = mix(bits + level.astype(np.int64).view(np.uint64)) & low
        out[k] = np.minimum.reduceat((value.view(np.uint64) & ~low) | pick, starts) & low
    return out


def signatures(docs: DataFrame, id_col: str, text: str, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: its id, a key equal for equal texts, its band keys and one byte of each sample."""
    samples = BANDS * ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands, sketches = [], []
            for _, words, bounds in hashed_words(batch.column(2)):
                texts, hashes, counts = _distinct(*shingles(words, bounds, SHINGLE_WORDS))
                present, starts = np.unique(texts, return_index=True)
                group_bands: list = [None] * (len(bounds) - 1)
                group_sketches: list = [None] * (len(bounds) - 1)
                if len(present):
                    picks = weighted_samples(hashes, counts * _weights(hashes, common), starts, samples)
                    keys = np.zeros((BANDS, len(present)), dtype=np.uint64)
                    for row in range(ROWS):
                        keys = mix(keys * np.uint64(31) + picks[row::ROWS])
                    for i, keyed, sketch in zip(present, keys.T.view(np.int64), picks.T.astype(np.uint8)):
                        group_bands[i], group_sketches[i] = keyed, sketch.tobytes()
                bands += group_bands
                sketches += group_sketches
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["id", "copy", "bands", "sketch"],
            )

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.md5(whole).alias("copy"), whole.alias("text"))
    return rows.mapInArrow(sign, "id long, copy string, bands array<long>, sketch binary")


def _agreeing(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) whose samples agree often enough to be worth verifying; the sketches may stand in either order."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                for i in (2, 3)
            )
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT))

    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(agree, "a long, b long")


def _similar(pairs: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """The pairs whose whole texts reach the threshold in weighted or in plain Jaccard similarity.

    The plain measure counts too, because the passages of a very large group
    of copies are common themselves, and weigh less than the copies' edits.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [
                    part
                    for _, words, bounds in hashed_words(batch.column(side))
                    for part in _split(*shingles(words, bounds, SHINGLE_WORDS))
                ]
                for side in (2, 3)
            ]
            kept = np.zeros(batch.num_rows, dtype=bool)
            for i, (a, b) in enumerate(zip(*sides)):
                hashes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
                in_a = np.bincount(at[: len(a)], minlength=len(hashes))
                in_b = np.bincount(at[len(a) :], minlength=len(hashes))
                least, most = np.minimum(in_a, in_b), np.maximum(in_a, in_b)
                weights = _weights(hashes, common)
                best = max((least * weights).sum() / (most * weights).sum(), least.sum() / most.sum())
                kept[i] = best >= threshold - 1e-12
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    joined = _with_both(pairs, texts, "text")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of `rows` for either id, named by the suffixes _a and _b."""
    for end in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _split(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [hashes[bounds[i] : bounds[i + 1]] for i in range(len(bounds) - 1)]


def _reaches(ids: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(id, alone, reach) for documents with shingles that no other of them has.

    `alone` counts these shingles. Two documents share at most size - alone of
    them, and together have at least size + the other's alone. So only a document with up
    to `reach` shingles alone can be similar; below 0 there is none. The bound
    for weighted similarity is never wider, as shingles of a single document weigh most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(1)):
                at, hashes, counts = _distinct(*shingles(words, bounds, SHINGLE_WORDS))
                size = np.bincount(at, counts, len(bounds) - 1).astype(np.int64)
                owners = batch.column(0).to_numpy()[row + at]
                columns = [hashes.view(np.int64), owners, counts, size[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "id", "n", "size"])

    rows = texts.join(ids.hint("merge"), "id", "left_semi").select("id", "text")
    single = (
        rows.mapInArrow(count, "shingle long, id long, n long, size long")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("id", "n", "size")).alias("only"))
        .where(F.col("documents") == 1)
        .select("only.*")
    )
    reach = F.floor((F.col("size") - F.col("alone")) / threshold - F.col("size") + 1e-6)
    found = single.groupBy("id").agg(F.sum("n").alias("alone"), F.max("size").alias("size"))
    return found.select("id", "alone", reach.alias("reach"))


def _spanning(entries: DataFrame) -> DataFrame:
    """The entries of buckets with several classes, with the largest class of each."""
    main = (
        entries.groupBy(*_BUCKET, "class")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*_BUCKET)
        .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes"))
        .where(F.col("classes") > 1)
        .select(*_BUCKET, "main")
    )
    # Counts are written before they are joined, so that the join shuffles both
    # sides itself and Spark can split the rows of a large bucket.
    return entries.join(staged(main, "near-duplicate-main"), _BUCKET)


def _stray_blocks(entries: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(home, tier, part, chunk, stray, id, class): which documents to compare in which task.

    `entries` are bucket entries (band, key, id, class). In each bucket that
    spans several classes, the documents outside the largest one are strays.
    Strays near the same class (`home`) and of similar reach (`tier`) are dealt into
    parts, and the documents within reach that share a bucket with a stray of a
    part are dealt into chunks of it.
    """
    spanning = staged(_spanning(entries).drop("main"), "near-duplicate-spanning")
    reaches = staged(_reaches(spanning.select("id").distinct(), texts, threshold), "near-duplicate-reaches")
    # Without shingles of its own a document may resemble any other.
    within = spanning.join(reaches, "id", "left").fillna({"alone": 0}).where(F.coalesce(F.col("reach") >= 0, F.lit(True)))
    tier = F.when(F.col("reach").isNotNull(), F.floor(F.log2(F.col("reach") + 1))).otherwise(_ANY_REACH)
    within = staged(within.select(*spanning.columns, "alone", tier.cast("int").alias("tier")), "near-duplicate-within")
    opened = staged(_spanning(within), "near-duplicate-open")
    strays = opened.where(F.col("class") != F.col("main"))
    homes = strays.groupBy("id", "class", "tier").agg(F.min("main").alias("home"))
    parts = staged(
        homes.groupBy("home", "tier").agg(F.ceil(F.count(F.lit(1)) / STRAYS).alias("parts")), "near-duplicate-parts"
    )
    part = F.pmod(F.xxhash64("id"), "parts").alias("part")
    placed = staged(homes.join(parts, ["home", "tier"]).select("id", "class", "home", "tier", part), "near-duplicate-strays")
    block = ["home", "tier", "part"]
    reached = staged(
        strays.select("id", *_BUCKET).join(placed.select("id", *block), "id").select(*block, *_BUCKET).distinct(),
        "near-duplicate-reached",
    )
    met = opened.select("id", "class", "alone", *[F.col(name).alias(f"own_{name}") for name in _BUCKET])
    same = [F.col(f"own_{name}") == F.col(name) for name in _BUCKET]
    near = met.join(reached, [*same, F.col("alone") < F.pow(F.lit(2), F.col("tier") + 1)])
    others = staged(near.select(*block, "id", "class").distinct(), "near-duplicate-others")
    chunks = staged(
        others.groupBy(*block).agg(F.ceil(F.count(F.lit(1)) / OTHERS).alias("chunks")), "near-duplicate-chunks"
    )
    dealt = others.join(chunks, block).withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), "chunks"))
    every = placed.join(chunks, block).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    columns = [*block, "chunk", "stray", "id", "class"]
    return dealt.withColumn("stray", F.lit(False)).select(*columns).union(
        every.withColumn("stray", F.lit(True)).select(*columns)
    )


def _links_of_strays(blocks: DataFrame, texts: DataFrame, common, threshold: float) -> DataFrame:
    """Links (a, b) from every stray to one document of each other class that it resembles."""

    def compare(table: pa.Table) -> pa.Table:
        ids, classes = table["id"].to_numpy(), table["class"].to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        for row, words, bounds in hashed_words(table["text"].combine_chunks()):
            at, hashes, counts = _distinct(*shingles(words, bounds, SHINGLE_WORDS))
            found.append((at + row, hashes.view(np.int64), counts))
        owner, hashes, counts = (np.concatenate(part) for part in zip(*found))
        known, place = np.unique(hashes.view(np.uint64), return_inverse=True)
        weights = _weights(known, common)[place]
        total = np.bincount(owner, counts, len(ids))
        weight = np.bincount(owner, counts * weights, len(ids))
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        links: list[tuple[int, int]] = []
        for stray in np.flatnonzero(table["stray"].to_numpy()):
            own = np.zeros(len(known), dtype=np.int64)
            mine = slice(ends[stray], ends[stray + 1])
            own[place[mine]] = counts[mine]
            least = np.minimum(own[place], counts)
            plain = np.bincount(owner, least, len(ids))
            rare = np.bincount(owner, least * weights, len(ids))
            best = np.maximum(plain / (total + total[stray] - plain), rare / (weight + weight[stray] - rare))
            near = np.flatnonzero((best >= threshold - 1e-12) & (classes != classes[stray]))
            near = near[np.unique(classes[near], return_index=True)[1]]
            links += [(ids[stray], ids[other]) for other in near]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # The ids grow with the corpus, so they are never broadcast.
    rows = blocks.hint("merge").join(texts, "id")
    return rows.groupBy("home", "tier", "part", "chunk").applyInArrow(compare, "a long, b long")


def _links(docs: DataFrame, heads: DataFrame, id_col: str, text: str, common, threshold: float) -> DataFrame:
    """Verified links (a, b) between different texts that join all classes."""
    entries = heads.select("id", "sketch", F.posexplode("bands").alias("band", "key"))
    sizes = entries.groupBy(*_BUCKET).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    shared = staged(entries.join(staged(sizes, "near-duplicate-sizes"), _BUCKET), "near-duplicate-buckets")
    central = shared.groupBy("id").agg(F.sum("size").alias("central"))
    texts = staged(
        docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
            # The ids grow with the corpus, so they are never broadcast.
            central.select("id").hint("merge"),
            "id",
            "left_semi",
        ),
        "near-duplicate-texts",
    )
    place = F.row_number().over(Window.partitionBy(*_BUCKET).orderBy(F.desc("central"), "id"))
    hubs = staged(
        shared.join(central, "id")
        .withColumn("place", place)
        .where(F.col("place") <= HUBS)
        .groupBy(*_BUCKET)
        .agg(F.collect_list(F.struct(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch"))).alias("hubs")),
        "near-duplicate-hubs",
    )
    # Copies meet the same hubs in most of their buckets. Each document gathers
    # its hubs, at most BANDS * HUBS, before any pair becomes a row.
    met = (
        shared.join(hubs, _BUCKET)
        .groupBy("id")
        .agg(F.any_value("sketch").alias("sketch"), F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
    )
    pairs = (
        met.select("id", "sketch", F.inline("hubs"))
        .where(F.col("id") != F.col("hub"))
        .select(
            F.least("id", "hub").alias("a"),
            F.greatest("id", "hub").alias("b"),
            F.col("sketch").alias("sketch_a"),
            F.col("hub_sketch").alias("sketch_b"),
        )
    )
    close = staged(_agreeing(pairs).distinct(), "near-duplicate-pairs")
    found = staged(_similar(close, texts, common, threshold), "near-duplicate-links")
    classes = connected_components(found, "a", "b").select(F.col("node").alias("id"), "component")
    rest = (
        shared.select("id", *_BUCKET)
        .join(hubs.select(*_BUCKET, F.explode("hubs.hub").alias("id")), [*_BUCKET, "id"], "left_anti")
        .join(classes, "id", "left")
        .select("id", *_BUCKET, F.coalesce("component", "id").alias("class"))
    )
    strays = _links_of_strays(_stray_blocks(rest, texts, threshold), texts, common, threshold)
    return found.union(staged(strays, "near-duplicate-stray-links"))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """One row per document: (doc_id, class_id, kept).

    Documents linked by chains of pairs with a similarity of at least
    `threshold` share a class; `class_id` is the smallest id in it, and `kept`
    marks the document with that id. Similarity is the Jaccard similarity of the
    multisets of five-word shingles, weighted by rarity or not, whichever is
    larger.

    Ids are unique integers. A text of one to four words is one shingle. Null
    texts count as empty; all texts without words but of the same characters are
    copies of each other. An empty table gives an empty result. Other columns
    are ignored.
    """
    common = common_shingles(docs, text)
    signed = staged(signatures(docs, id_col, text, common), "near-duplicate-signatures")
    # Written before it is joined, so that Spark can split the rows of a text with very many copies.
    heads = staged(signed.groupBy("copy").agg(F.min("id").alias("head")), "near-duplicate-heads")
    firsts = signed.join(heads.select(F.col("head").alias("id")), "id", "left_semi").where(F.col("sketch").isNotNull())
    links = _links(docs, firsts, id_col, text, common, threshold)
    members = signed.select("id", "copy").join(heads, "copy")
    classes = connected_components(links, "a", "b").select(F.col("node").alias("head"), "component")
    classed = members.join(classes, "head", "left").withColumn("class_id", F.coalesce("component", "head"))
    return classed.select(
        F.col("id").alias("doc_id"), "class_id", F.coalesce(F.col("id") == F.col("class_id"), F.lit(False)).alias("kept")
    )
