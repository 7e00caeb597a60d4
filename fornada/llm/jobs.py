"""Predefined corpus jobs that read a directory of Parquet tables and return a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fornada.llm import bpe
from fornada.llm.corpus import read_table
from fornada.llm.credentials import STRONG_KINDS, find_secrets
from fornada.llm.jaccard_join import find_similarity_components
from fornada.llm.language import fit_language_model, identify_languages
from fornada.llm.line_dedup import remove_duplicate_lines_with_stats
from fornada.llm.mixing import plan_mix
from fornada.llm.quality import fit_line_labeller, assess_quality
from fornada.llm.shards import write_shards
from fornada.llm.substring_dedup import remove_duplicate_substrings
from fornada.llm.top_k import quantise, top_k
from fornada.storage.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return find_similarity_components(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and hashes of the ids and bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, bpe.Tokenizer(spark, rank_file), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    flagged_docs = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    return identify_languages(flagged_docs, model).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash for `STRONG_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_duplicate_lines_with_stats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words, returning word counts and a hash of what remains."""
    docs = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text = coalesce("text", lit(""))
    normalised_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Write all texts as shards of shuffled 2,048-token sequences, and list the sequences."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = out_dir or new_scratch_path(spark, "shards")
    return write_shards(docs, bpe.Tokenizer(spark, rank_file), shard_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labeller = fit_line_labeller(docs, read_table(spark, data_dir, "labels"))
    return assess_quality(docs, labeller).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources."""
    docs = read_table(spark, data_dir, "documents")
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )
