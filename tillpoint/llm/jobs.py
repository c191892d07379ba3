"""Jobs: each operation of this subpackage over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (
    boilerplate_lines,
    byte_tokens,
    chat_snapshots,
    decontamination,
    hard_negatives,
    language_model,
    line_quality,
    near_duplicates,
    prefix_forest,
    source_mixing,
    token_alignment,
    url_rules,
)
from tillpoint.llm.secret_ledger import SecretLedger
from tillpoint.session import staged, work_path
from tillpoint.sources.tables import read_table


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least eight sites share."""
    return boilerplate_lines.remove_widespread_lines(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the basic kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = SecretLedger(spark, work_path(spark, "secret-ledger")).findings(docs)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.first, s.stop)), ",")

    def of_kind(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    basic = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found inside a document."""
    return decontamination.contained_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels")
    field = line_quality.train_line_field(docs, labels.where(~held_out))
    return line_quality.score_documents(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return prefix_forest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), count=5)


def maximal_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations that no longer one continues, rendered for chat training."""
    return chat_snapshots.render_maximal(read_table(spark, folder, "conversations"))


# Top-level domains and sections that the crawl keeps or leaves out.
PAGE_RULES = (
    url_rules.UrlRule("org", "/", "allow"),
    url_rules.UrlRule("example.org", "/es/", "block"),
    url_rules.UrlRule("example.org", "/en/1", "block"),
    url_rules.UrlRule("com", "/fr/", "allow"),
    url_rules.UrlRule("com", "/de/", "block"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their place in a mix that gives small sources more weight."""
    return source_mixing.mix_sources(read_table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_tokens.encode_texts(docs, ranks).drop("text")
    return byte_tokens.decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document match, and how usual the matches are in the corpus."""
    docs = read_table(spark, folder, "documents")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    outputs = ["n_first", "n_second", "n_groups", "groups_sha256", "links"]
    aligned = staged(token_alignment.align_tokens(docs, *files, outputs), "token-alignment")
    return token_alignment.rate_links(aligned, token_alignment.count_links(aligned)).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the five nearest positives of every fiftieth embedding.

    Every seventh embedding first moves to the next label, so that labels overlap.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
