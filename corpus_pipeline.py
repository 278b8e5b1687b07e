"""Turn raw documents into training tokens: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

The pipeline drops toxic documents, near duplicates and benchmark-contaminated documents, then redacts secrets and
tokenizes the text. Each stage's output is checkpointed to Parquet and read by the next stage, so losing an executor
does not recompute earlier stages.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm import bpe, decontamination, secret_scan, simhash, toxicity
from tallyhouse.llm.documents import read_documents, sanitize_text
from tallyhouse.llm.tasks import temp_column_name
from tallyhouse.llm.vocabulary import Vocabulary, read_tokenizer
from tallyhouse.session import build_session
from tallyhouse.sources.folders import resolve_output_folder
from tallyhouse.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    model = toxicity.train_severity_model(
        read_documents(spark, sf_dir), read_input(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Repeated rows count as duplicates, and all texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    original_text_col = temp_column_name()
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_text_col, col("text"))
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, packed ``token_ids`` and a ``round_trip`` flag.

    The flag is true if the ids decode back to the text. Null text is treated as empty. Other columns are dropped.
    """
    vocabulary = Vocabulary.from_json(read_tokenizer(spark))
    tokenized_df = bpe.with_token_ids(
        docs.select("doc_id", sanitize_text()), vocabulary, round_trip=True
    )
    return tokenized_df.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        (col("decoded") == col("text")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage writes to a subdirectory named after it, under ``out_dir`` or a scratch directory.
    """
    docs = read_documents(spark, sf_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet((output_folder / name).path)
        docs = spark.read.schema(result_df.schema).parquet((output_folder / name).path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), *sys.argv[1:]).drop("token_ids").show()
