"""Turn raw documents into a mixed, deduplicated and decontaminated training corpus.

Each stage is a function of (spark, docs, tables_folder). `run` applies them in
order and writes every stage's result as Parquet for the next to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.boilerplate_lines import remove_widespread_lines
from tillpoint.llm.decontamination import contained_items
from tillpoint.llm.line_quality import score_documents, train_line_field
from tillpoint.llm.near_duplicates import near_duplicate_classes
from tillpoint.llm.source_mixing import mix_sources
from tillpoint.session import staged
from tillpoint.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line classifier holds to be of low quality."""
    field = train_line_field(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, field, score="_quality").where(F.col("_quality") >= 0.5).drop("_quality")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sites share out of the texts, and count characters anew."""
    cleaned = remove_widespread_lines(docs)
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    copies = staged(near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id"), "near-duplicate-copies")
    # The copies grow with the corpus, so they are never broadcast.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contained_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(staged(found, "benchmark-documents"), "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in the training mix."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("MinHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("mixing sources to target weights", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
