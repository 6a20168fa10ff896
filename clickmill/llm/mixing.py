"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each document has an expected copy count of ``target / source_size``. The cumulative sum of these counts, starting
at a random offset per source, assigns each document an interval. It is sampled once per integer in that interval.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.llm.rows import (
    nulls_last,
    row_digest,
    salted_join,
    replicate_rows_by_key,
)
from clickmill.llm.text import split_words
from clickmill.operators.ranking import with_counts_above
from clickmill.sources.storage import materialize

# Accumulate expected counts in fixed point so that rounding error never gives a document an extra copy.
_RATE_TYPE = "decimal(18, 15)"
_POSITION_TYPE = "decimal(18, 0)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    Attributes:
        weights: Weight per source. Sources missing from a mapping have weight 0. A sequence is assigned
            round-robin to the sources, in code point order with null last.
        total: Size of the mix, as a multiple of the corpus size.
        max_epochs: Cap on each source's target, as a multiple of its size. The excess is redistributed by weight.
        seed: Random seed for each source's sampling offset.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total < 0
            or not 0 < self.max_epochs < 1000
        ):
            raise ValueError(
                "A mix needs weights and a total that are not negative, and max_epochs from 0 to 1000."
            )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source.value").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_counts_above(
        sources.withColumns({"score": col("source"), "one": lit(1)}), [], ["one"]
    )
    weight_index = (col("one_total") - col("one_above") - 1) % len(weights)
    return ranked.select(
        *sources.columns,
        lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def _with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, limited to its cap.

    Uses water-filling. Sources reach their caps in order of ``cap / weight``. Each source gives a candidate scale
    factor by assuming that all earlier sources are capped, and redistribution converges to the largest candidate.
    """
    sources = _with_source_weights(sources, config.weights).withColumn(
        "cap", col("source_size") * float(config.max_epochs)
    )
    sort_key = struct((col("cap") / col("weight")).alias("fills_at"), "source")
    cumulative = with_counts_above(
        sources.filter("weight > 0").withColumn("score", sort_key),
        [],
        ["cap", "weight"],
    )
    ((corpus_size,),) = sources.agg(zeroifnull(F.sum("source_size"))).collect()
    remaining_size = config.total * corpus_size - (
        col("cap_total") - col("cap_above") - col("cap")
    )
    ((scale,),) = cumulative.agg(
        zeroifnull(F.max(remaining_size / (col("weight_above") + col("weight"))))
    ).collect()
    return sources.select(
        "source", "source_size", least("cap", col("weight") * scale).alias("target")
    )


def _row_key(docs: DataFrame, id_col: str) -> Column:
    return struct(col(id_col).alias("id"), row_digest(docs).alias("digest"))


def _compute_copy_counts(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    doc_sizes = docs.select(
        _row_key(docs, id_col).alias("key"),
        nulls_last(col(source_col)).alias("source"),
        size(split_words(col(text_col))).cast("long").alias("size"),
        # This only breaks ties between identical rows, so the result stays deterministic.
        monotonically_increasing_id().alias("tie_break"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    targets = _with_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )

    sort_key = struct(
        "size", xxhash64(lit(config.seed), "key").alias("shuffled"), "tie_break"
    )
    ranked = with_counts_above(
        doc_sizes.withColumns({"score": sort_key, "one": lit(1)}), ["source"], ["one"]
    )
    ranked = materialize(
        ranked.select("key", "source", "size", col("one_above").alias("place")),
        "places",
    )

    sampling_rate = zeroifnull(try_divide("target", "source_size")).cast(_RATE_TYPE)
    offset = (pmod(xxhash64(lit(config.seed), "source"), lit(10**9)) / 10**9).cast(
        _RATE_TYPE
    )
    start, end = (
        floor(offset + (col("place") + step).cast(_POSITION_TYPE) * sampling_rate)
        for step in (0, 1)
    )
    return salted_join(ranked, targets, "source", ["place"]).withColumn(
        "copies", (end - start).cast("long")
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size`` in words, ``source_size``, source ``target`` and number of ``copies``.

    Documents are sorted by descending size, so a source's sampled word count differs from its target by less than
    its longest document. Ties are broken by a hash, so results are deterministic under any partitioning.
    Prefix sums are computed over range partitions, so no task has to process a whole source.

    A null or empty text has size 0, and a source with no words contributes no rows. Null is treated as a regular
    source. Duplicate rows count as separate documents.
    """
    key_columns = col("key.id").alias(id_col), col("source.value").alias(source_col)
    return _compute_copy_counts(docs, config, id_col, text_col, source_col).select(
        *key_columns, "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, returning only the input columns."""
    copy_counts = (
        _compute_copy_counts(docs, config, id_col, text_col, source_col)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return replicate_rows_by_key(docs, _row_key(docs, id_col), copy_counts)
