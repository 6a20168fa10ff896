"""Pipeline that turns raw documents into the token ids of a training mix. Part of ``clickmill.llm``.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
their input columns. Null, empty and duplicate rows are handled as documented by the underlying operators.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from clickmill.llm import byte_bpe, line_dedup, mixing, quality, simhash
from clickmill.llm.queries import (
    STANDARD_MIX,
    read_corpus_table,
    load_standard_vocabulary,
)
from clickmill.session import build_session, freeing_shuffles
from clickmill.sources.storage import scratch_path, temporary_scratch, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or calibrated cutoffs, including those with null or empty text."""
    return quality.drop_low_quality(
        docs,
        quality.calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    return line_dedup.drop_repeated_lines(docs, counts=False).withColumn(
        "n_chars", length("text").cast("long")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate group. Documents with no words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Repeated documents keep their ``doc_id``."""
    return mixing.mix_sources(docs, STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and SHA-256 of the decoded bytes. Null text produces no tokens."""
    vocabulary = load_standard_vocabulary()
    tokens_df = byte_bpe.decode_rows(byte_bpe.encode(docs, vocabulary), vocabulary)
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return tokens_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored under ``spark.checkpoint.dir`` and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with temporary_scratch(spark), freeing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="where to write the table of token ids")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.data), arguments.output)
