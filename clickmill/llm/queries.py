"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests.

The digests allow comparing two runs, or a run and an audit, without storing another copy of the corpus.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from clickmill.llm import (
    byte_bpe,
    chat,
    line_dedup,
    mixing,
    quality,
    repeated_spans,
    secret_scan,
    simhash,
)
from clickmill.llm.neighbours import NeighbourIndex
from clickmill.llm.text import or_empty, utf8
from clickmill.llm.vocabulary import Vocabulary
from clickmill.sources.storage import scratch_path

STANDARD_MIX = mixing.MixConfig(weights=(5, 2, 1), total=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,256 BPE ranks from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {RANK_FILE}, or name it in TOKENIZER_DIR."
        )
    return Vocabulary.load(Path(directory, RANK_FILE))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte windows and report each document's removal counts and a digest of the kept bytes."""
    deduped_df = repeated_spans.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = length(utf8(col("text"))).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours, among all other embeddings, for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), count=5
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and their decoded output."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    token_ids = col("token_ids")
    encoded = byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return byte_bpe.decode_rows(encoded, vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations as training text, dropping those contained in a longer or earlier conversation."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the locations of secrets in each document. Without ``ledger_dir``, no state persists between scans."""
    ledger = secret_scan.SecretLedger(
        spark, ledger_dir or scratch_path(spark, "secret-ledger")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's lines appear in an earlier document, with a digest of the remaining lines."""
    deduped_df = line_dedup.drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(or_empty(col("text")), 256).alias("kept_sha256"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, counting all copies."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base rules and its language's calibrated cutoffs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated_df = quality.evaluate_quality(
        docs,
        quality.calibrate_cutoffs(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )
