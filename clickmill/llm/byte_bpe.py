"""Byte-level BPE encoding and decoding with a given vocabulary.

Spark's higher-order functions apply merges in rank order to the bytes of each distinct word, with the ranks as a
query constant. Frequent words are encoded once for the whole corpus, and rare words once per document that
contains them. Only word counts are shuffled, never texts or tokens.
"""

import base64
import itertools
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    format_string,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    log2,
    make_valid_utf8,
    raise_error,
    shiftleft,
    shiftright,
    transform,
    when,
    zip_with,
)

from clickmill.llm.rows import with_derived_columns, unused_column_name
from clickmill.llm.text import concat_bytes, let, or_empty
from clickmill.llm.vocabulary import ID_BITS, NO_TOKEN, Vocabulary, merge_with_heap
from clickmill.llm.word_blocks import (
    SplitTexts,
    rebatch_by_bytes,
    with_memory_release,
    split_texts,
)
from clickmill.sources.storage import materialize

# Bytes of text that a task splits into words at a time.
BLOCK_BYTES = 8 << 20

# Size limit for the frequent words and their token IDs, since every task gets a copy.
SHARED_BYTES = 64 << 20

# Spark arrays are immutable, so merging with a fold is quadratic in word length. Longer words are merged with a heap.
MAX_FOLD_WORD_BYTES = 256

_SLOT_SHIFT = 6

_ENCODED_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from one JSON string that Spark constant-folds, avoiding an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _array_subquery(
    spark: SparkSession, elements: list, element_type: pa.DataType
) -> Column:
    """Wrap a large array in a scalar subquery. It must be selected as a column before use in a higher-order function.

    A literal would be inlined in every plan description, and the application retains those after the query ends.
    """
    return spark.createDataFrame(
        pa.table({"elements": pa.array([elements], pa.list_(element_type))})
    ).scalar()


def _slot_mask(vocabulary: Vocabulary) -> int:
    return 2 ** (max(vocabulary.ranks.values()) + 1).bit_length() - 1


def _rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a hash table of merge ranks by ID pair, as an array of small maps because Spark map lookups are linear.

    The pair's hash selects the slot. Within a slot, the left ID determines the right ID, so it serves as the key.
    """
    mask = _slot_mask(vocabulary)
    slots = defaultdict(dict)
    for (left, right), rank in vocabulary.merges.items():
        slots[(left << _SLOT_SHIFT ^ right) & mask][left] = rank
    return _array_subquery(
        spark,
        [slots.get(slot) for slot in range(mask + 1)],
        pa.map_(pa.int64(), pa.int64()),
    )


def _apply_bpe_merges(word: Column, rank_map: Column, vocabulary: Vocabulary) -> Column:
    """Encode a word as token IDs by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies.

    The state has one entry per token and a sentinel at each end. An entry stores the token ID in its low bits and
    the rank of merging it with the next token in its high bits, so the minimum entry is the next merge.
    """
    sentinel = lit(NO_TOKEN).cast("long")
    mask = _slot_mask(vocabulary)

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high, ID_BITS).bitwiseOR(low)

    def make_entry(left: Column, right: Column) -> Column:
        slot = shiftleft(left, _SLOT_SHIFT).bitwiseXOR(right).bitwiseAND(mask)
        return pack(coalesce(rank_map[slot][left], sentinel), left)

    def merge_best_pair(entries: Column, _: Column) -> Column:
        def merge_at(merged_id: Column, position: Column) -> Column:
            prev_id = entries[position - 2].bitwiseAND(sentinel)
            next_id = entries[position + 1].bitwiseAND(sentinel)
            return transform(
                F.slice(entries, 2, MAX_FOLD_WORD_BYTES + 1),
                lambda next_entry, index: when(index >= position, next_entry)
                .when(index < position - 2, entries[index])
                .when(index < position - 1, make_entry(prev_id, merged_id))
                .otherwise(make_entry(merged_id, next_id)),
            )

        def try_merge(min_entry: Column) -> Column:
            rank = shiftright(min_entry, ID_BITS)
            position = array_position(entries, min_entry).cast("int")
            return when(rank == sentinel, entries).otherwise(
                let(position, partial(merge_at, rank))
            )

        return let(array_min(entries), try_merge)

    def merge_all(ids: Column) -> Column:
        initial_entries = zip_with(
            concat(array(sentinel), ids, array(sentinel)), ids, make_entry
        )
        entries = F.filter(
            aggregate(ids, initial_entries, merge_best_pair),
            lambda entry: entry != pack(sentinel, sentinel),
        )
        return transform(entries, lambda entry: entry.bitwiseAND(sentinel).cast("int"))

    byte_ids = _large_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )
    single_bytes = F.split(F.decode(word, "ISO-8859-1"), "")
    return let(transform(single_bytes, lambda byte: byte_ids[F.ascii(byte)]), merge_all)


def _serialize_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of words and token IDs to Parquet bytes, prefix-compressing the sorted words."""
    encodings = {"word": "DELTA_BYTE_ARRAY", "ids.list.element": "BYTE_STREAM_SPLIT"}
    for batch in batches:
        table = pa.table(batch).cast(_ENCODED_WORDS_SCHEMA)
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=encodings,
        )
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _deserialize_words(blobs: Iterable[bytes]) -> pa.Table:
    tables = (
        pq.ParquetFile(pa.BufferReader(blob))
        .read(use_threads=False)
        .cast(_ENCODED_WORDS_SCHEMA)
        for blob in blobs
    )
    return pa.concat_tables([_ENCODED_WORDS_SCHEMA.empty_table(), *tables])


def _encode_frequent_words(
    texts: DataFrame, vocabulary: Vocabulary, block_bytes: int, shared_bytes: int
) -> list[bytes]:
    """Encode and serialize words that occur more than once, keeping the most frequent that fit in ``shared_bytes``.

    Tasks handle serialization and deserialization, so the driver only holds compressed data.
    """
    spark = texts.sparkSession
    pattern = vocabulary.pattern

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes):
            words, indexes, _ = split_texts(block["text"], pattern)
            yield pa.record_batch({"word": words, "count": np.bincount(indexes)})

    counts = texts.select("text").mapInArrow(
        with_memory_release(count_words), "word binary, count long"
    )
    counts = counts.filter(length("word") <= MAX_FOLD_WORD_BYTES).groupBy("word")
    repeated_words = materialize(
        counts.agg(floor(4 * log2(F.sum("count"))).alias("tier")).filter("tier > 0"),
        "words",
    )
    # In the worst case, a word needs a four-byte token ID per byte, plus its own bytes and two offsets.
    tiers = sorted(
        repeated_words.groupBy("tier").agg(F.sum(5 * length("word") + 8)).collect(),
        reverse=True,
    )
    cumulative_sizes = itertools.accumulate(size for _, size in tiers)
    frequent_words = repeated_words.filter(
        col("tier").isin(
            [
                row.tier
                for row, size in zip(tiers, cumulative_sizes)
                if size <= shared_bytes
            ]
        )
    )
    frequent_words = frequent_words.repartition(
        spark.sparkContext.defaultParallelism
    ).sortWithinPartitions("word")
    ids = let(
        col("ranks"), lambda ranks: _apply_bpe_merges(col("word"), ranks, vocabulary)
    )
    encoded = frequent_words.withColumn("ranks", _rank_map(spark, vocabulary)).select(
        "word", ids.alias("ids")
    )
    return [
        bytes(row.packed)
        for row in encoded.mapInArrow(
            with_memory_release(_serialize_words), "packed binary"
        ).collect()
    ]


def _runs_and_gaps(split: SplitTexts, ids: pa.ListArray) -> dict[str, pa.ListArray]:
    """Return each text's ``runs`` of known IDs, distinct ``rare_words`` and ``gaps`` (rare word indexes between runs)."""
    (words, indexes, starts), text_indexes = split, np.arange(len(split.starts))
    ids_by_word = ids.take(indexes)
    gaps = np.flatnonzero(ids_by_word.is_null())
    gap_starts = gaps.searchsorted(starts)
    gap_text_indexes = starts.searchsorted(gaps, "right") - 1
    runs = pa.ListArray.from_arrays(
        ids_by_word.offsets.take(np.sort(np.append(starts, gaps))), ids_by_word.values
    )
    rare_keys, rare_indexes = np.unique(
        gap_text_indexes * len(words) + indexes[gaps], return_inverse=True
    )
    rare_starts = rare_keys.searchsorted(text_indexes * len(words))
    return {
        "runs": pa.ListArray.from_arrays(gap_starts + text_indexes, runs),
        "rare_words": pa.ListArray.from_arrays(
            rare_starts, words.take(rare_keys % len(words))
        ),
        "gaps": pa.ListArray.from_arrays(
            gap_starts, (rare_indexes - rare_starts[gap_text_indexes]).astype(np.int32)
        ),
    }


def _look_up_words(
    texts: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int,
    broadcast_cache: Broadcast,
) -> DataFrame:
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    whole_word_pieces = vocabulary.whole_word_pieces

    def get_known_ids(words: pa.Array, cache: pa.Table) -> pa.ListArray:
        frequent_words, frequent_ids = cache.columns
        long_words = words.filter(
            pc.greater(pc.binary_length(words), MAX_FOLD_WORD_BYTES)
        ).to_pylist()
        local_encodings = {word: merge_with_heap(word, ranks) for word in long_words}
        local_encodings |= {piece: [ranks[piece]] for piece in whole_word_pieces}
        known_words = pa.chunked_array(
            [
                *frequent_words.chunks,
                pa.array(list(local_encodings), frequent_words.type),
            ]
        )
        # Swapping the build and probe sides would create a much larger hash table for every block.
        positions = pc.index_in(known_words, words).fill_null(len(words)).to_numpy()
        source_indexes = np.full(len(words) + 1, -1)
        np.maximum.at(source_indexes, positions, np.arange(len(known_words)))
        ids = pa.concat_arrays(
            [
                *frequent_ids.chunks,
                pa.array(list(local_encodings.values()), frequent_ids.type),
            ]
        )
        return ids.take(pa.array(source_indexes[:-1], mask=source_indexes[:-1] < 0))

    def look_up_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _deserialize_words(broadcast_cache.value)
        for block in rebatch_by_bytes(batches, block_bytes):
            split = split_texts(block["text"], pattern)
            yield pa.record_batch(
                {"id": block["id"]}
                | _runs_and_gaps(split, get_known_ids(split.words, cache))
            )

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, runs array<array<int>>, rare_words array<binary>, gaps array<int>"
    return texts.mapInArrow(with_memory_release(look_up_batches), schema)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shared_bytes: int = SHARED_BYTES,
) -> DataFrame:
    """Return the ID and ``token_ids`` of every row, including duplicates. The size settings do not affect the result.

    Null or empty text produces no tokens, and text is never truncated. Special tokens are not recognized:
    their strings are encoded as ordinary text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    texts = docs.select(
        col(id_col).alias("id"), make_valid_utf8(or_empty(col(text_col))).alias("text")
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        _encode_frequent_words(texts, vocabulary, block_bytes, shared_bytes)
    )

    def encode_rare_words(ranks: Column) -> Column:
        return transform(
            "rare_words", lambda word: _apply_bpe_merges(word, ranks, vocabulary)
        )

    def fill_gaps(rare_ids: Column) -> Column:
        pairs = zip_with(
            "runs",
            "gaps",
            lambda run, gap: array(run, coalesce(rare_ids[gap], array())),
        )
        return flatten(flatten(pairs))

    token_ids = let(let(col("ranks"), encode_rare_words), fill_gaps)
    partially_encoded = _look_up_words(texts, vocabulary, block_bytes, broadcast_cache)
    partially_encoded = partially_encoded.withColumn(
        "ranks", _rank_map(docs.sparkSession, vocabulary)
    )
    return partially_encoded.select(
        col("id").alias(id_col), token_ids.alias("token_ids")
    )


def _token_bytes_by_id(vocabulary: Vocabulary) -> list[bytes | None]:
    pieces_by_id = {rank: piece for piece, rank in vocabulary.ranks.items()}
    return [pieces_by_id.get(rank) for rank in range(max(pieces_by_id) + 1)]


def _concat_token_bytes(token_ids: Column, pieces: Column) -> Column:
    def get_piece(token_id: Column) -> Column:
        return coalesce(
            get(pieces, token_id),
            raise_error(format_string("Unknown token id %s.", token_id)),
        )

    return when(isnotnull(token_ids), concat_bytes(transform(token_ids, get_piece)))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. Null input returns null; an out-of-vocabulary ID raises an error."""
    pieces = [
        None if piece is None else base64.b64encode(piece).decode()
        for piece in _token_bytes_by_id(vocabulary)
    ]
    return _concat_token_bytes(token_ids, _large_literal(pieces, "array<binary>"))


def decode_rows(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column equivalent to ``decode``, without inlining the vocabulary in the query plan."""
    pieces_col = unused_column_name(df, "pieces")
    pieces_by_id = _array_subquery(
        df.sparkSession, _token_bytes_by_id(vocabulary), pa.binary()
    )
    # Without a generator in between, the pieces would be collapsed into the ID projection and copied into every row.
    df = with_derived_columns(
        df, col(ids_col), lambda ids: {ids_col: ids, pieces_col: pieces_by_id}
    )
    return df.withColumn(
        "decoded", _concat_token_bytes(col(ids_col), col(pieces_col))
    ).drop(pieces_col)
