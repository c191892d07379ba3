"""Find secrets in versioned texts, running each version of a rule once over each distinct text.

Every version of every file is addressed by the SHA-256 of its text. A ledger in
shared storage remembers which rules have run over a text and what they found. A
run applies only those rules that the ledger lacks for a text, so a new or changed
rule costs no second run of the others. The findings are then joined back to
every path and version that holds the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.session import staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Names the rule in the ledger; any change to the rule gives it another name."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


# Credentials assigned to a name, cloud access keys, long hexadecimal strings,
# and headers of private keys. The order decides between equal positions.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)

SPANS = "array<struct<first:int,rank:int,stop:int,kind:string>>"
# One row for each scan of a text: the rules that ran, and where they matched.
LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<first:int,stop:int,rule:string>>"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _at_least(size: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= size


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, rules, spans) for a table of distinct (blob, text, rules).

    The column `rules` lists the versions of the rules to run over the text.
    Spans are whole matches, leftmost and non-overlapping per rule, in code
    points with an exclusive end; texts without secrets have none.
    """
    matches = F.array(
        *[
            F.when(
                F.array_contains("rules", rule.version) & F.col("text").rlike(rule.pattern),
                F.arrays_zip(
                    F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
                    F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
                    F.transform(
                        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), _at_least(rule.least)
                    ).alias("valid"),
                ),
            )
            for rule in rules
        ]
    )
    # A text's pieces between matches and the matches themselves alternate, so
    # running sums of their lengths give the positions.
    per_rule = blobs.select("blob", "rules", F.posexplode_outer(matches).alias("rank", "found")).where(
        # The first rule's row stays in any case, so that every text is reported.
        F.col("found").isNotNull() | (F.col("rank") == 0)
    )
    rows = per_rule.select("blob", "rules", "rank", F.posexplode_outer("found").alias("at", "match")).select(
        "blob", "rules", "rank", "at", "match.*"
    )
    so_far = Window.partitionBy("blob", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far).cast("int")
    placed = rows.withColumn("stop", stop)
    version = F.element_at(F.array(*[F.lit(rule.version) for rule in rules]), F.col("rank") + 1)
    span = F.struct((F.col("stop") - F.col("size")).alias("first"), "stop", version.alias("rule"))
    return placed.groupBy("blob").agg(
        F.first("rules").alias("rules"), F.collect_list(F.when(F.col("valid"), span)).alias("spans")
    )


class SecretLedger:
    """The texts that one ledger folder knows, the rules that ran over them and what was found."""

    def __init__(self, spark: SparkSession, folder: str, rules: tuple[Rule, ...] = RULES):
        self.spark = spark
        self.path = os.path.join(folder, "scans")
        self.rules = rules
        # An append without rows creates the table on first use and changes nothing later.
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def _scans(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def scan(self, versions: DataFrame, text: str = "text") -> None:
        """Run over each text of `versions` the rules that it has not seen, and record them."""
        # Copies of a text are combined before they are moved.
        texts = (
            versions.select(_blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .groupBy("blob")
            .agg(F.first("text").alias("text"))
        )
        seen = self._scans().groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        current = F.array(*[F.lit(rule.version) for rule in self.rules])
        missing = F.when(F.col("seen").isNull(), current).otherwise(F.array_except(current, "seen"))
        fresh = texts.join(seen, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)
        self._spans_of(fresh).write.mode("append").parquet(self.path)

    def _spans_of(self, fresh: DataFrame) -> DataFrame:
        return find_spans(fresh, self.rules)

    def _known_spans(self) -> DataFrame:
        """(blob, spans) of the texts in which the current rules found something."""
        ranks = self.spark.createDataFrame(
            [(rule.version, rank, rule.kind) for rank, rule in enumerate(self.rules)], "rule string, rank int, kind string"
        )
        # A text that two runs scanned at the same time is recorded twice, hence the set.
        return (
            self._scans()
            .select("blob", F.explode("spans").alias("span"))
            .select("blob", "span.*")
            .join(F.broadcast(ranks), "rule")
            .groupBy("blob")
            .agg(F.array_sort(F.collect_set(F.struct("first", "rank", "stop", "kind"))).alias("spans"))
        )

    def findings(self, versions: DataFrame, text: str = "text") -> DataFrame:
        """`versions` without its text, with `spans`: the secrets of each row's text, maybe none.

        Scans new texts first. Spans are sorted by start and then by the rules' order.
        Every row of `versions` is returned once, repeated ones too; null texts count as
        empty. Other columns may have any name; an existing column `spans` is replaced.
        """
        self.scan(versions, text)
        # Written first, so that Spark can split the rows of a text with very many copies.
        known = staged(self._known_spans(), "known-secrets")
        others = [F.col(f"`{name}`") for name in versions.drop(text, "spans").columns]
        paths = versions.select(_blob(text).alias("blob"), F.struct(*others).alias("path"))
        spans = F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
        return paths.join(known, "blob", "left").select("path.*", spans)
