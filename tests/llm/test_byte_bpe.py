"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the original text."""

import itertools
import os
import random
import sys
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from clickmill.llm.byte_bpe import MAX_FOLD_WORD_BYTES, decode, decode_rows, encode
from clickmill.llm.queries import load_standard_vocabulary
from clickmill.llm.vocabulary import Vocabulary, merge_with_heap
from clickmill.llm.word_blocks import with_memory_release, split_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

# Constructed so that a longer token outranks its parts and the last token is unreachable by merging.
ADVERSARIAL_VOCABULARY = Vocabulary(
    {bytes([byte]): byte for byte in range(256)}
    | {
        token: rank
        for rank, token in enumerate(
            [b"aab", b"aa", b"bab", b"ba", b"ab", b"aaaa", b"bbb"], 256
        )
    }
)


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(spark, rows, vocabulary, **encode_kwargs):
    encoded_df = encode(documents(spark, rows, 2), vocabulary, **encode_kwargs)
    results = encoded_df.select(
        "*", decode(col("token_ids"), vocabulary).alias("decoded")
    ).collect()
    encoding = build_tiktoken_encoding(vocabulary)
    assert Counter(
        (doc_id, tuple(token_ids), bytes(decoded))
        for doc_id, token_ids, decoded in results
    ) == Counter(
        (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("rank_file", "sizes"),
    [
        ("byte_bpe_50k", {}),
        ("byte_bpe_multi_50k", {"block_bytes": 3000, "shared_bytes": 10_000}),
    ],
)
def test_edge_case_texts_match_tiktoken(spark, rank_file, sizes):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "I'll say  it's   DON'T\r\n\r\n 12345 <|endoftext|> 日本語のテキスト ½ \x85\u2028 end  ",
    ]
    texts += [
        "".join(rng.choices("ab \n\t'sé9.\x1c\u00a0中\U0001f600", k=200))
        for _ in range(50)
    ]
    texts += [
        char * (MAX_FOLD_WORD_BYTES + offset)
        for char in "a=\x01"
        for offset in (-1, 0, 1)
    ]
    texts += [
        f"it{new_unicode_char}'s {new_unicode_char}'ll do"
        for new_unicode_char in "\u0558\ua7ce\U000323b0\U00011de0"
    ]
    texts += [
        generate_text(1, 20_000),
        generate_text(2, 4000).replace(" ", ""),
        " " * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    vocabulary = Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{rank_file}.tiktoken")
    assert_matches_tiktoken(spark, rows, vocabulary, **sizes)


def test_adversarial_vocabulary_matches_tiktoken(spark):
    rng = random.Random(0)
    text = "\n".join(
        ["bbb", *("".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(500))]
    )
    assert_matches_tiktoken(spark, [(1, text)], ADVERSARIAL_VOCABULARY)


@given(st.text("ab", min_size=4, max_size=60))
def test_heap_merge_matches_tiktoken(word):
    assert merge_with_heap(
        word.encode(), ADVERSARIAL_VOCABULARY.ranks
    ) == build_tiktoken_encoding(ADVERSARIAL_VOCABULARY).encode_ordinary(word)


@given(
    st.lists(st.text("as'9.  \né\u00a0\u2028中", max_size=12), min_size=1, max_size=12)
)
def test_split_texts_matches_per_text_regex_split(texts):
    words, word_indexes, offsets = split_texts(
        pa.array(["skipped", *texts])[1:], ADVERSARIAL_VOCABULARY.pattern
    )
    actual = [
        words.take(indexes).cast(pa.string()).to_pylist()
        for indexes in np.split(word_indexes, offsets[1:-1])
    ]
    assert actual == [
        regex.findall(ADVERSARIAL_VOCABULARY.pattern, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("neighbour", "char_class"), [("a", r"\p{L}"), ("7", r"\p{N}")]
)
def test_unicode_letter_and_number_classes_match_tiktoken(neighbour, char_class):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    class_encoding = build_tiktoken_encoding(
        Vocabulary(ADVERSARIAL_VOCABULARY.ranks, char_class)
    )
    expected_characters = class_encoding.decode(
        class_encoding.encode_ordinary("".join(characters))
    )
    texts = [neighbour + character for character in characters]
    words, word_indexes, offsets = split_texts(
        pa.array(texts), ADVERSARIAL_VOCABULARY.pattern
    )
    assert (
        set(itertools.compress(characters, np.diff(offsets) == 1))
        ^ set(expected_characters)
        == set()
    )
    assert b"".join(words.take(word_indexes).to_pylist()) == "".join(texts).encode()


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    def decode_ids(token_ids):
        return (
            spark.range(1)
            .select(
                decode(lit(token_ids).cast("array<int>"), ADVERSARIAL_VOCABULARY).alias(
                    "data"
                )
            )
            .first()
            .data
        )

    assert (decode_ids([0xC3, 256, 0xFF]), decode_ids([]), decode_ids(None)) == (
        b"\xc3aab\xff",
        b"",
        None,
    )
    with pytest.raises(Exception, match="Unknown token id 999"):
        decode_ids([999])


def test_empty_input(spark):
    assert encode(documents(spark, []), load_standard_vocabulary()).isEmpty()


def test_task_releases_unused_memory_on_completion():
    batch = pa.record_batch({"text": ["one", "two"]})
    with mock.patch.object(pa, "default_memory_pool") as mock_pool:
        assert list(with_memory_release(iter)([batch, batch])) == [batch, batch]
    mock_pool.return_value.release_unused.assert_called_once_with()


def test_frequent_words_are_not_serialized_in_task_closure(spark):
    text = " ".join(map(str, range(10_000)))
    docs = documents(spark, [(1, text), (2, text)])
    with mock.patch.object(
        type(docs), "mapInArrow", autospec=True, side_effect=type(docs).mapInArrow
    ) as mock_map_in_arrow:
        encode(docs, ADVERSARIAL_VOCABULARY)
    assert len(cloudpickle.dumps(mock_map_in_arrow.call_args.args[1])) < len(text)


def test_decode_rows_preserves_all_rows_and_rejects_unknown_ids(spark):
    expected = [([0xC3, 256, 0xFF], b"\xc3aab\xff"), ([], b""), ([], b""), (None, None)]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids, _ in expected], "ids array<int>"
    )
    assert decode_rows(df, ADVERSARIAL_VOCABULARY, "ids").collect() == expected
    with pytest.raises(Exception, match="Unknown token id 999"):
        decode_rows(
            df.withColumn("token_ids", lit([999])), ADVERSARIAL_VOCABULARY
        ).collect()


def test_vocabulary_is_not_inlined_in_plan_or_copied_into_rows(spark, capsys):
    vocabulary = load_standard_vocabulary()
    decode_rows(
        encode(documents(spark, [(1, "one two two three")]), vocabulary), vocabulary
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(plan) < 50_000
    assert "ranks#" not in plan and "pieces#" not in plan


def test_frequent_words_broadcast_is_compressed(spark):
    text = " ".join(map(str, range(50_000)))
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as mock_broadcast:
        assert_matches_tiktoken(spark, [(1, text), (2, text)], ADVERSARIAL_VOCABULARY)
    assert len(cloudpickle.dumps(mock_broadcast.call_args_list[0].args[0])) < len(text)
