"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and is materialized before the next starts,
so losing an executor only reruns its active tasks. The classifiers are trained on the ``documents``
and ``labels`` tables in ``sf_dir``. Every stage except the last returns exactly its input columns,
regardless of their names, and all stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from snapstrata.llm import recipe
from snapstrata.llm.mixing import mix
from snapstrata.llm.quality import score_quality
from snapstrata.llm.simhash import drop_near_duplicates
from snapstrata.llm.toxicity import score_toxicity
from snapstrata.session import materialize
from snapstrata.sources.snapshots import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null texts, empty texts and duplicate rows are kept."""
    scored = score_toxicity(
        _to_operator_input(docs, "text"),
        recipe.toxicity_model(spark, sf_dir),
        cutoff=recipe.TOXICITY_CUTOFF,
    )
    return scored.filter("NOT is_toxic").select("original.*")


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and blank texts. Duplicate rows are kept."""
    scored = score_quality(
        _to_operator_input(docs, "text"), recipe.quality_model(spark, sf_dir)
    )
    return scored.filter("keep").select("original.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample groups above their target weight, with no upsampling. A null language or source is its own group."""
    input_df = _to_operator_input(docs, "doc_id", "text", "lang", "source").withColumn(
        "domain", recipe.domain_of(col("source"))
    )
    return mix(input_df, recipe.MIXTURE_WITHOUT_REPEATS).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a sequence. A null or empty text counts as one token."""
    return recipe.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _to_operator_input(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in ``original``, so its output cannot overwrite it."""
    return docs.select(*input_columns, struct("*").alias("original"))
