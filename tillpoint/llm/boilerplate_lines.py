"""Remove lines that many different sites repeat, such as notices and menus.

The number of distinct sites per line is estimated with HyperLogLog sketches,
which merge by aggregation, so a line on every page of the corpus costs one
small sketch per task. Lines whose estimate lies near the limit are then
counted exactly.

An article that many sites carry is not boilerplate. Its lines always stand beside the
same text, whereas a notice stands beside other text on each site. So the
longest other line of each document is counted in the same way as its site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.session import staged


# A line on at least this many sites, beside as many different texts, is boilerplate.
MIN_SITES = 8
# Estimates within this share of the limit are replaced by exact counts: over
# six standard errors of a sketch with 2^12 registers.
NEAR = 0.1
SKETCH_BITS = 12


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_rows(docs: DataFrame, id_col: str, text: str, site: str) -> DataFrame:
    """(id, site, key, beside) of every line that has a visible character.

    `key` is the line's hash and `beside` that of the longest other line, null if there is none.
    """
    visible = F.filter(_lines(text), lambda line: F.trim(line) != "")
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(site), F.lit("")).alias("site"),
        F.transform(visible, lambda line: F.struct(F.length(line).alias("size"), F.xxhash64(line).alias("key"))).alias("lines"),
    ).withColumn("longest", F.array_max("lines"))
    second = F.array_max(F.filter("lines", lambda line: line.key != F.col("longest.key")))
    rows = sized.select("id", "site", "longest.key", second.key.alias("second"), F.explode("lines.key").alias("line"))
    beside = F.when(F.col("line") == F.col("key"), F.col("second")).otherwise(F.col("key"))
    return rows.select("id", "site", F.col("line").alias("key"), beside.alias("beside"))


def widespread_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """(key, sites) of the lines found on at least `min_sites` distinct sites, beside as many different texts.

    `key` is the line's xxhash64. Documents without a site count as one site of
    their own. `sites` is exact near the limit and estimated beyond.
    """
    lines = _line_rows(docs, id_col, text, site)
    counted = ["site", "beside"]
    sketches = [F.hll_sketch_agg(name, F.lit(SKETCH_BITS)).alias(name) for name in counted]
    estimates = lines.groupBy("key").agg(*sketches).select("key", *[F.hll_sketch_estimate(name).alias(name) for name in counted])
    fewest = F.least(*counted)
    likely = staged(estimates.where(fewest >= min_sites * (1 - NEAR)), "line-spread")
    near = fewest <= min_sites * (1 + NEAR)
    exact = (
        lines.join(likely.where(near).select("key"), "key", "left_semi")
        .groupBy("key")
        .agg(*[F.countDistinct(name).alias(name) for name in counted])
        .where(fewest >= min_sites)
    )
    return likely.where(~near).union(exact).select("key", F.col("site").alias("sites"))


def remove_widespread_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """`docs` with boilerplate lines taken out of `text`, and `removed_lines`, how many went.

    All documents and columns stay. A document without any line of its own keeps
    its text: it is one of many copies, which document deduplication settles
    without losing the content. Every other document is cleaned, however short. Null and empty texts
    stay as they are, and blank lines are never removed. Line order is kept.
    An existing column `removed_lines` is replaced. Ids are unique.
    """
    spread = staged(widespread_lines(docs, id_col, text, site, min_sites), "widespread-lines").select("key")
    found = (
        _line_rows(docs, id_col, text, site)
        .join(spread, "key", "left_semi")
        .groupBy(F.col("id").alias("_line_doc"))
        .agg(F.collect_set("key").alias("_keys"), F.count(F.lit(1)).alias("_removed"))
    )
    found = staged(found, "lines-to-remove")
    # One row per changed document: the table grows with the corpus, so it is never broadcast.
    rest = docs.drop("removed_lines")
    marked = rest.join(found.hint("merge"), rest[id_col] == found["_line_doc"], "left")
    visible = F.size(F.filter(_lines(text), lambda line: F.trim(line) != ""))
    goes = found["_removed"].isNotNull() & (found["_removed"] < visible)
    kept = F.array_join(
        F.filter(_lines(text), lambda line: (F.trim(line) == "") | ~F.array_contains(found["_keys"], F.xxhash64(line))), "\n"
    )
    cleaned = F.when(goes, kept).otherwise(rest[text]).alias(text)
    columns = [cleaned if name == text else rest[name] for name in rest.columns]
    return marked.select(*columns, F.when(goes, found["_removed"]).otherwise(0).alias("removed_lines"))
