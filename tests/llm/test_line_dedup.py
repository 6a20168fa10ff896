"""Tests that line deduplication matches an in-memory reference, regardless of partition and batch boundaries."""

import math
from collections import Counter

from clickmill.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    lower,
    generate_text,
    collect_row_counts,
)


def reference_line_dedup(rows) -> Counter:
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    first_rank_by_line, results = {}, Counter()
    ranked_rows = sorted(
        ((math.inf if row[0] is None else row[0], *row) for row in rows),
        key=lambda row: row[0],
    )
    for rank, doc_id, text in ranked_rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_rank_by_line.setdefault(normalize(line), rank) == rank
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_frequent_line_is_kept_only_in_first_document(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    footer = "All Rights Reserved"
    rows = [
        (doc_id, f"{generate_text(doc_id % 40, 5)}\n{footer}\n\t{footer.upper()}\r")
        for doc_id in range(100, 400)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{footer}\nonly without an id"),
        (None, "only without an id"),
    ]
    rows += [
        (20, "ééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ"),
        (21, "ééééééééé\néééééééééé\nÉéééééééééé"),
        *[rows[0]] * 2,
    ]
    docs = documents(spark, rows)
    result_df = drop_repeated_lines(docs)
    assert collect_row_counts(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(rows)
    assert_extra_columns_preserved(result_df, docs)


def test_deduplicates_very_long_texts(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    rows = [
        (1, "\n".join(lines[::2])),
        (2, "\n".join(lines)),
        (3, "x" * 2_000_000),
        (4, "X" * 2_000_000),
    ]
    result_df = drop_repeated_lines(documents(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(rows)


def test_keep_bitmaps_are_run_length_encoded(spark):
    rows = [(1, "a repeated line"), (2, "a\nb\na repeated line\na repeated line\nc")]
    bitmaps = {
        row.key.id: [tuple(run) for run in row.keep]
        for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert bitmaps == {1: [(0, 1)], 2: [(0, 2), (4, 1)]}


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
