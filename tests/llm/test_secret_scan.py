"""Secret scanning matches a plain regex search and never scans anything twice. All secrets are fake."""

import re
from collections import Counter

from pyspark.sql.functions import col, explode, struct

from clickmill.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.stops import stop_before_publishing

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_secret_scan(text: str | None) -> tuple:
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(findings, key=lambda secret: secret[1]))


def collect_secrets(scan_df) -> Counter:
    return Counter(
        (doc_id, tuple(map(tuple, secrets))) for doc_id, secrets in scan_df.collect()
    )


def test_spans_match_reference_on_edge_cases(spark, tmp_path, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        '\U0001f600é PassWord\' : "0123456789abcdef" and APIKEY=AKIA00000000000000.',
        "token=12345678901 token=123456789012 token=secret: abcdefghijklmnop",
        f"AKIA{'X' * 13} AKIAAKIA{'X' * 10} {'f' * 15} {'f' * 16} {'F' * 16} to\u212aen=123456789012",
        f"{generate_text(1, 1000)} {'0123456789abcdef é' * 20_000}",
    ]
    rows = [
        *enumerate(texts),
        (None, texts[8]),
        (None, texts[8]),
        (9, texts[9]),
        (9, texts[10]),
    ]
    scan_df = SecretLedger(spark, str(tmp_path)).scan(documents(spark, rows))
    assert collect_secrets(scan_df) == Counter(
        (doc_id, reference_secret_scan(text)) for doc_id, text in rows
    )
    assert_native_plan(scan_df, capsys)


def test_detects_private_keys_and_web_tokens(spark, tmp_path):
    text = f"-----BEGIN RSA PRIVATE KEY----- eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 16}"
    scan_df = SecretLedger(spark, str(tmp_path)).scan(documents(spark, [(1, text)]))
    assert collect_secrets(scan_df) == {
        (1, (("private_key", 0, 31), ("web_token", 32, 72))): 1
    }


def test_scans_only_new_blob_and_rule_version_pairs(cramped_spark, tmp_path):
    ledger = SecretLedger(cramped_spark, str(tmp_path))
    leaked_secret = "token=made-up-for-a-test"

    def scan_history(versions, rules=BASE_RULES):
        history_df = documents(cramped_spark, versions).withColumn(
            "at", struct(col("lang").alias("path"), "doc_id")
        )
        findings = collect_secrets(ledger.scan(history_df, rules, id_col="at"))
        return {
            tuple(location): len(secrets) for location, secrets in findings
        }, ledger.read().select(explode("versions")).count()

    history = [(1, leaked_secret, "a"), (2, "clean", "a"), (1, "clean", "b")]
    assert scan_history(history) == ({("a", 1): 1, ("a", 2): 0, ("b", 1): 0}, 6)
    history += [(3, leaked_secret, "moved"), (3, "new", "b")]
    with stop_before_publishing("scan-"):
        scan_history(history)
    assert (
        scan_history(history)
        == scan_history(history)
        == ({("a", 1): 1, ("a", 2): 0, ("b", 1): 0, ("moved", 3): 1, ("b", 3): 0}, 9)
    )

    secret_counts, pair_count = scan_history(
        history, [SecretRule("assign", "new"), *BASE_RULES[1:]]
    )
    assert (
        [location for location, count in secret_counts.items() if count],
        pair_count,
    ) == ([("b", 3)], 12)


def test_handles_empty_input(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(documents(spark, [])).isEmpty()
