"""Incremental secret scanning across all file revisions, using only DataFrame operations.

Each text is content-addressed by its SHA-256 (a *blob*), and each rule by a digest of its definition (its *version*).
A ledger records which blobs were scanned with which versions, and where they matched, so that nothing is rescanned.
It stores offsets only, never the secrets themselves.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_repeat,
    arrays_zip,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.llm.rows import salted_join
from clickmill.llm.text import let, or_empty
from clickmill.operators.joins import broadcast_if_small
from clickmill.sources.cache import digest
from clickmill.sources.storage import list_names, materialize, write_table


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    A match is dropped if its capture group ``group`` has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Digest of the rule definition, which changes whenever any field changes."""
        return digest(*astuple(self))


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
)

# Each row holds either the rule ``versions`` that a blob was scanned with, or ``findings`` for that blob.
_LEDGER_SCHEMA = "blob binary, versions array<string>, findings array<struct<version: string, start: bigint, end: bigint>>"


def _content_hash(text: Column) -> Column:
    return unhex(sha2(or_empty(text), 256))


def _occurrence_key() -> Column:
    """Hash a (blob, id) pair into a compact join key. A collision only causes a blob to be scanned twice."""
    return xxhash64("blob", "id")


def _is_pending(rule_index: int) -> Column:
    return bit_get("pending", lit(rule_index)) == 1


def _matches(text: Column, rule: SecretRule) -> Column:
    """Return one struct per regex match, or null if there are none.

    Each holds the match's ordinal (``place``), the ``gap`` since the previous match, its ``length``, and whether it
    meets the rule's minimum length (``counts``).
    """

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    def build_match_structs(match_texts: Column) -> Column:
        groups = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else match_texts
        )
        matches = arrays_zip(
            array_repeat(lit(rule.version), size(match_texts)),
            sequence(lit(1), size(match_texts)),
            F.slice(get_lengths(split(text, rule.pattern)), 1, size(match_texts)),
            get_lengths(match_texts),
            transform(groups, lambda group: length(group) >= rule.min_length),
        )
        matches = matches.cast(
            "array<struct<version: string, place: int, gap: int, length: int, counts: boolean>>"
        )
        return when(size(match_texts) > 0, matches)

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_match_structs)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each ``blob`` with the rules set in its ``pending`` bitmask, and return any ``findings``."""
    rule_matches = [
        when(_is_pending(index), _matches(col("text"), rule))
        for index, rule in enumerate(rules)
    ]
    matches = blobs.select(
        "blob", inline(flatten(array_compact(array(*rule_matches))))
    ).distinct()
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob", "version").orderBy("place")
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    spans = matches.withColumn("end", end).filter("counts")
    return (
        spans.groupBy("blob", "version")
        .agg(collect_list(finding).alias("findings"))
        .drop("version")
    )


class SecretLedger:
    """Scan history stored in a folder. Each scan appends one part atomically, so a failed scan adds nothing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        """Read all ledger entries. Each holds either the scanned rule ``versions`` or ``findings`` for a ``blob``."""
        parts = [
            f"{self.folder}/{name}"
            for name in list_names(self.spark, self.folder)
            if name.startswith("scan-")
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*parts)

    def _pending(self, doc_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return blobs that need scanning, with one occurrence key (``sighting``) and a ``pending`` rule bitmask."""
        scanned_flags = (
            array_contains("versions", rule.version).cast("long") for rule in rules
        )
        scanned_mask = sum(
            shiftleft(flag, index) for index, flag in enumerate(scanned_flags)
        )
        scanned = self.read().groupBy("blob").agg(bit_or(scanned_mask).alias("seen"))
        blobs = doc_blobs.groupBy("blob").agg(
            F.min(_occurrence_key()).alias("sighting")
        )
        pending_mask = 2 ** len(rules) - 1 - zeroifnull("seen")
        return (
            blobs.join(scanned, "blob", "left")
            .withColumn("pending", pending_mask)
            .filter("pending != 0")
        )

    def _record(
        self, texts: DataFrame, doc_blobs: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        pending = materialize(self._pending(doc_blobs, rules), "pending-blobs")
        if pending.isEmpty():
            return
        to_scan = broadcast_if_small(pending.select("sighting", "pending"))
        findings = _scan_blobs(
            texts.withColumn("sighting", _occurrence_key()).join(to_scan, "sighting"),
            rules,
        )
        versions = array(
            *[
                when(_is_pending(index), rule.version)
                for index, rule in enumerate(rules)
            ]
        )
        scanned = pending.select("blob", array_compact(versions).alias("versions"))
        write_table(
            scanned.unionByName(findings, allowMissingColumns=True),
            f"{self.folder}/scan-{uuid.uuid4().hex}",
        )

    def scan(
        self,
        docs: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger, and return every row's id and ``secrets``.

        The id identifies the text's source; for revision history, use a struct of path and revision. Each secret has a
        ``kind`` and the ``start`` and exclusive ``end`` of its full match, in code points. Secrets are sorted by start,
        then by rule order. Null or empty text has no secrets, and duplicate rows are preserved.
        """
        if not 0 < len({rule.version for rule in rules}) == len(rules) < 63:
            raise ValueError("A scan takes 1 to 62 different rules.")
        text = or_empty(col(text_col))
        texts = docs.select(
            col(id_col).alias("id"),
            _content_hash(text).alias("blob"),
            text.alias("text"),
        )
        doc_blobs = materialize(texts.select("id", "blob"), "blob-paths")
        self._record(texts, doc_blobs, rules)

        versions = lit([rule.version for rule in rules])
        kinds = lit([rule.kind for rule in rules])
        findings = self.read().select("blob", inline("findings"))
        findings = findings.withColumn(
            "rule_no", array_position(versions, col("version"))
        ).filter("rule_no > 0")
        findings = findings.groupBy("blob").agg(
            collect_set(struct("start", "rule_no", "end")).alias("found")
        )

        def to_secret(span: Column) -> Column:
            kind = kinds[span["rule_no"] - 1]
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        secrets = coalesce(transform(sort_array("found"), to_secret), array())
        return salted_join(doc_blobs, findings, "blob", ["id"]).select(
            col("id").alias(id_col), secrets.alias("secrets")
        )
