"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
Stages whose returned DataFrame passes text to Python workers set a small Arrow batch size on the
session, because the result is evaluated lazily when the caller writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from fundloom.llm.frames import (
    nest_row,
    set_default_arrow_batch_size,
    shuffle_file_cleanup,
    unnest_row,
)
from fundloom.llm.jaccard import drop_near_duplicates
from fundloom.llm.mixing import mix_sources
from fundloom.llm.packing import pack_documents
from fundloom.llm.passages import remove_repeated_passages
from fundloom.llm.quality import filter_by_quality
from fundloom.llm.queries import QUALITY_THRESHOLD, fit_quality_model, read_corpus_table
from fundloom.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, treating null text as empty.

    The classifier is trained on the labelled documents in ``sf_dir``. If there are no labels,
    all documents are kept.
    """
    set_default_arrow_batch_size(spark)
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard 0.8, five-word shingles).

    Documents with no words are kept, duplicate rows are removed, and rows with no id are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and update ``n_chars``.

    Documents with every word removed are dropped. Those with nothing removed, including null and
    empty ones, are unchanged.
    """
    set_default_arrow_batch_size(spark)
    metadata = col("row").withField("text", lit(""))
    deduped_df = remove_repeated_passages(
        nest_row(docs, "doc_id", "text").withColumn("row", metadata)
    )
    is_modified = col("n_removed") > 0
    filtered_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    return unnest_row(filtered_df, text=col("text"), n_chars=n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources at their target weights, downsampling overrepresented ones.

    Null is treated as a separate source.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack contiguous ranges of the mixed corpus into sequences, one row per chunk of token ids.

    Null or empty text produces only the end-of-document token.
    """
    set_default_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, materializing each stage as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with shuffle_file_cleanup(spark):
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
