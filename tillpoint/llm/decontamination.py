"""Find benchmark items inside training documents, however long those are.

An item lies inside a document when most of its word shingles occur there.
Plain MinHash compares whole sets and misses a short item in a long text. Here
each item keeps only its smallest shingle hashes as a signature, and documents
are probed for those. Items are grouped by size; every size class has its own
largest signature hash, and a document shingle is looked up only in classes that
reach it: in few, where most items are long. Candidates are verified by exact containment of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.session import staged


SHINGLE_WORDS = 5
CONTAINMENT = 0.8

# Signature length, and the share of it that must be found. An item contained
# to 80% falls short of 4 of 12 hashes once in 16,000 times.
SIGNATURE = 12
LEAST_FOUND = 1 / 3


def _words(text: str) -> Column:
    """Lower-cased words between white space."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\t-\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def _shingled(rows: DataFrame, kept: list[str], text: str, hashed: bool) -> DataFrame:
    """`kept` columns and `shingles`: every run of five words, as text or hashed; null below five words.

    Unpack `shingles` with `explode_outer`: the filter that Spark derives from
    `explode` would compute the words anew for every shingle.
    """
    n = SHINGLE_WORDS

    def shingle(first: Column) -> Column:
        run = [F.get("words", first + i) for i in range(n)]
        return F.xxhash64(*run) if hashed else F.concat_ws(" ", *run)

    worded = rows.select(*kept, _words(text).alias("words"))
    found = F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), shingle))
    return worded.select(*kept, found.alias("shingles"))


def _signatures(items: DataFrame) -> DataFrame:
    """(item, size_class, needed, hash): the smallest distinct shingle hashes of each item."""
    sized = _shingled(items, ["item"], "text", hashed=True).select(
        "item", F.array_sort(F.array_distinct("shingles")).alias("hashes")
    )
    return sized.select(
        "item",
        F.floor(F.log2(F.size("hashes"))).alias("size_class"),
        F.ceil(F.least(F.size("hashes"), F.lit(SIGNATURE)) * LEAST_FOUND).alias("needed"),
        F.explode_outer(F.slice("hashes", 1, SIGNATURE)).alias("hash"),
    ).where(F.col("hash").isNotNull())


def _probes(texts: DataFrame, limits: dict[int, int]) -> DataFrame:
    """(doc, hash, size_class): each shingle of `texts`, once for every size class whose largest hash reaches it."""
    reached = F.array(*[F.when(F.col("hash") <= top, F.lit(size)) for size, top in limits.items()]).cast("array<long>")
    return (
        _shingled(texts, ["doc"], "text", hashed=True)
        .select("doc", F.explode_outer("shingles").alias("hash"))
        .select("doc", "hash", F.explode_outer(reached).alias("size_class"))
        .where(F.col("size_class").isNotNull())
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """(doc_id, item_id, containment) for each item found in each document.

    An item is found when at least `containment` of its distinct five-word
    shingles occur in the document. Items and documents of under five words,
    empty or null match nothing. Ids are unique; an item repeated under
    another id is found under both. Other columns are ignored.
    """
    tests = staged(items.select(F.col(item_col).alias("item"), F.col(item_text).alias("text")), "benchmark-items")
    signatures = staged(_signatures(tests), "benchmark-signatures")
    # One row per size class, of which there are at most 64.
    limits = dict(signatures.groupBy("size_class").agg(F.max("hash")).collect())
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"))
    candidates = staged(
        _probes(texts, limits)
        .join(signatures, ["size_class", "hash"])
        .groupBy("doc", "item", "needed")
        .agg(F.countDistinct("hash").alias("found"))
        .where(F.col("found") >= F.col("needed"))
        .select("doc", "item"),
        "benchmark-candidates",
    )
    suspects = texts.join(candidates, "doc")
    in_docs = _shingled(suspects, ["doc", "item"], "text", hashed=False)
    in_items = _shingled(tests, ["item"], "text", hashed=False).select(
        "item", F.array_distinct("shingles").alias("wanted")
    )
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return (
        in_docs.join(in_items, "item")
        .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), share.alias("containment"))
        .where(F.col("containment") >= containment)
    )
