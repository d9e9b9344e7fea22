"""Production parameters shared by the standalone jobs and the corpus pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from snapstrata.llm.byte_bpe import BytePairTokenizer
from snapstrata.llm.mixing import Mixture
from snapstrata.llm.ordinal import OrdinalModel
from snapstrata.llm.packing import tokenize_and_split, pack
from snapstrata.llm.quality import train_quality
from snapstrata.llm.toxicity import train_toxicity
from snapstrata.sources.snapshots import read_table

NEIGHBOURS = 20
NEIGHBOUR_RECALL = 0.97
# Assumes that a false negative (toxic document kept) costs three times as much as a false positive.
TOXICITY_CUTOFF = 0.25
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# Sources by domain; unlisted sources map to the domain "other".
DOMAINS = {
    "web": ("src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15"),
}
MIXTURE = Mixture(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 45,
        ("news",): 20,
        ("books",): 25,
        ("other",): 10,
        ("*", "en"): 3,
    },
    max_epochs=3,
)
MIXTURE_WITHOUT_REPEATS = replace(MIXTURE, share=0.8, max_epochs=1)


def domain_of(source: Column) -> Column:
    """Map a source to its domain in the data mixture."""
    return coalesce(
        *(when(source.isin(*sources), domain) for domain, sources in DOMAINS.items()),
        lit("other"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train a toxicity model on the severities in the ``toxic`` column of ``labels``."""
    return train_toxicity(*_read_training_data(spark, data_dir, "toxic"))


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train a quality model on the ratings in the ``quality`` column of ``labels``."""
    return train_quality(*_read_training_data(spark, data_dir, "quality"))


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize and pack documents. Each piece includes a CRC-32 checksum of its token ids for loaders to verify."""
    pieces = tokenize_and_split(
        documents,
        BytePairTokenizer.load(tokenizer_path),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_training_data(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("grade")
    )
    return read_table(spark, data_dir, "documents"), ratings
