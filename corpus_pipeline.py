"""Text preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Null ids, languages and sources pass
through, and every stage accepts extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from fornada.llm import bpe
from fornada.llm.corpus import read_table
from fornada.llm.jaccard_join import drop_near_duplicates
from fornada.llm.jobs import SOURCE_WEIGHTS
from fornada.llm.line_dedup import remove_duplicate_lines
from fornada.llm.mixing import mix
from fornada.llm.quality import fit_line_labeller, drop_low_quality
from fornada.storage.scratch import RollingScratchTable, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, fit_line_labeller(examples, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per near-duplicate cluster and drop documents left with no words."""
    deduplicated = remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mix(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether the round trip is lossless."""
    encoded = bpe.encode(docs, bpe.Tokenizer(spark), round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is staged as Parquet, replacing the prior one."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = RollingScratchTable(spark)
    for _, transform in STAGES:
        with scratch_scope(spark):
            docs = scratch_table.stage(transform(spark, docs, sf_dir))
    return docs
