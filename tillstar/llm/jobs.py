"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, sf_dir)`` and returns one row for each row of
the table it is about, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    decontaminate,
    fill_middle,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    page_text,
    piecewise,
    prefix_trie,
    quality,
    toxicity,
    warc,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices in every document, to keep or drop it by."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    found = decontaminate.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC and list the captures by URL and time."""
    return warc.archive_pages(_table(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piecewise fingerprints of every document and of a half-replaced version."""
    return piecewise.fingerprint_edits(_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less, in random order.

    A document has as many rows as the mixture has copies of it.
    """
    return mixing.mix_sources(_table(spark, sf_dir, "documents"))


def distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, or nearly so."""
    return line_dedup.dedup_lines(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def article_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, without the site's template."""
    return page_text.main_text(_table(spark, sf_dir, "pages"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending places."""
    documents = _table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.train(documents, _table(spark, sf_dir, "labels")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, as its labels would have it."""
    documents = _table(spark, sf_dir, "documents")
    return quality.score_quality(documents, quality.train(documents, _table(spark, sf_dir, "labels")))


def shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What conversations have in common from their start, and the words a prefix cache saves."""
    return prefix_trie.prefix_trie(_table(spark, sf_dir, "conversations"))


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document turned into a fill-in-the-middle example, by the digests of both texts."""
    filled = fill_middle.fill_in_middle(_table(spark, sf_dir, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return filled.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(back, 256).alias("restored_sha256")
    )


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is by a language model of the corpus."""
    return language_model.score_texts(_table(spark, sf_dir, "documents"))
