"""Queries that run each operator on a full table in a data directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from motorlake.llm.bpe import Vocabulary, encode_texts, load_vocabulary
from motorlake.llm.columns import fingerprint, null_to_empty
from motorlake.llm.decontamination import find_contamination
from motorlake.llm.extraction import extract_main_text
from motorlake.llm.language import fit_language_model, identify_language
from motorlake.llm.multi_index import build_index, search, tune_index
from motorlake.llm.near_duplicates import find_near_duplicate_classes
from motorlake.llm.quality import fit_quality_model, score_quality
from motorlake.llm.repeated_spans import remove_repeated_spans
from motorlake.llm.sharding import assign_shards
from motorlake.llm.warc import extract_page_id, read_archives, write_archives
from motorlake.sources.storage import create_temp_dir
from motorlake.sources.tables import table_path

NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, load_default_vocabulary(), packed=True, decoded_col="decoded"
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts together."""
    text = null_to_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        fingerprint(text).alias("content"),
    )
    return (
        assign_shards(docs, NUM_SHARDS, "content", "size", "doc_id")
        .withColumns({"law": lit("bytes"), "grown_shard": lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and return each record's metadata."""
    archive_dir = f"{create_temp_dir(spark)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = tune_index(build_index(vectors), NUM_NEIGHBOURS)
    return search(index, vectors.filter("vec_id % 20 = 0"), NUM_NEIGHBOURS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and report the number of characters removed per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, removed_col="removed_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination by matched words and benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
