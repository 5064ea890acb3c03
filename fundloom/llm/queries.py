"""Queries that run each corpus operator with production settings on a full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from fundloom.llm.jaccard import SimilarityConfig, jaccard_join
from fundloom.llm.language_model import score_texts, train_language_model
from fundloom.llm.mixing import schedule_sources
from fundloom.llm.packing import pack_documents
from fundloom.llm.passages import remove_repeated_passages
from fundloom.llm.quality import RuleEnsemble, fit_rule_ensemble, score_quality
from fundloom.llm.top_k import build_index, quantise_vectors, search
from fundloom.llm.web_archive import read_archive_index, archive_pages
from fundloom.sources.tables import table_path
from fundloom.workspace import scratch_path

QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is null or belongs to the fold excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the quality labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(QUALITY_FOLDS)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_rule_ensemble(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return the archive index."""
    archive_dir = output_dir or scratch_path(spark)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive_index(spark, archive_dir)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard >= 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, SimilarityConfig(shingle_words=4, threshold=0.85))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(spark, data_dir)).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return per-document word counts and a hash of the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    whitespace_pattern = r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block and slot in a data mix that downsamples the largest sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return (
        schedule_sources(docs)
        .drop("text")
        .withColumn("selected", col("slot").isNotNull())
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each ``vec_id`` divisible by 100."""
    vectors = quantise_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0))


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on 90% of the documents, then score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), "text"
    )
    model_dir = output_dir or scratch_path(spark)
    train_language_model(docs.filter(~col("held_out")), model_dir)
    return score_texts(docs, model_dir)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return each chunk with a token id checksum."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
