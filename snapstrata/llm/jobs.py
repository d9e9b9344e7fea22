"""Jobs that run each operator on its full table with production parameters. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapstrata.llm import (
    chat,
    html_extraction,
    mixing,
    quality,
    recipe,
    simhash,
    toxicity,
    warc,
)
from snapstrata.llm.neighbours import VectorIndex
from snapstrata.session import new_scratch_folder
from snapstrata.sources.snapshots import read_table


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    factor = index.tuned_factor(queries, recipe.NEIGHBOURS, recipe.NEIGHBOUR_RECALL)
    return index.search(queries, recipe.NEIGHBOURS, factor)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of another."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.extract_articles(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (16 hex digits) and the smallest id in its connected component of near-duplicates."""
    documents = read_table(spark, data_dir, "documents")
    components = simhash.near_duplicate_components(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxic documents."""
    documents = read_table(spark, data_dir, "documents")
    model = recipe.toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(documents, model, cutoff=recipe.TOXICITY_CUTOFF)
    return scored.select("doc_id", "expected_severity", "toxic_probability", "is_toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected grade and flag documents that pass the quality filter."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), recipe.quality_model(spark, data_dir)
    )
    return scored.select("doc_id", "expected_grade", "quality_probability", "keep")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix that upsamples small sources, with one row per sampled document and epoch."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "domain", recipe.domain_of(col("source"))
    )
    return mixing.mix(documents, recipe.MIXTURE).select(
        "doc_id", "domain", "lang", "source", "tokens", "epoch"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document chunk."""
    return recipe.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``folder`` or a scratch folder, then read them back and summarize the records."""
    records, chunks = warc.build_page_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    files = warc.write_archives(
        records, chunks, folder or new_scratch_folder(spark, "archives")
    )
    return warc.summarize_archived_pages(warc.read_archives(files))
