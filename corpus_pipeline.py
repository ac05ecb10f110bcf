"""Text corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from motorlake.llm.bpe import encode_texts
from motorlake.llm.columns import null_to_empty
from motorlake.llm.decontamination import drop_contaminated
from motorlake.llm.language import fit_language_model, filter_by_language_score
from motorlake.llm.near_duplicates import drop_near_duplicates
from motorlake.llm.queries import load_default_vocabulary, read_table
from motorlake.llm.repeated_spans import remove_repeated_spans
from motorlake.operators.checkpoints import written_table


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop texts that clearly match none.

    Null texts and texts without letters are dropped. A missing ``lang`` or id is allowed.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans after their first occurrence and recompute ``n_chars``.

    Rows whose text is null or ends up empty are dropped.
    """
    deduped = remove_repeated_spans(docs).filter(col("text") != "")
    return deduped.withColumn("n_chars", length("text").cast("bigint"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by the ``benchmark`` table in ``sf_dir``; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids``, with a token count and a round-trip decoding check.

    A null text is treated as empty and has no tokens.
    """
    return encode_texts(docs, load_default_vocabulary(), decoded_col="decoded").select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. The tables are kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir))
    return docs
