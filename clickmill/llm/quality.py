"""Quality filtering rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

As in Learn then Test (Angelopoulos et al., 2021), rules and candidate cutoffs are fixed in advance, so all
labelled documents serve as a holdout set. Every step is a DataFrame operation.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    bool_or,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from clickmill.llm.rows import (
    with_lookup_columns,
    with_derived_columns,
    unused_column_name,
)
from clickmill.llm.text import WORD_PATTERN, let, split_lines, or_empty, split_words
from clickmill.operators.joins import broadcast_if_small

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"

# Each rule maps a document's metrics to a score from 0 to 1. Scores at or above the rule's cutoff are rejected.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "symbols": lambda metrics: try_divide(metrics["n_symbols"], metrics["word_chars"]),
    "capitals": lambda metrics: try_divide(
        metrics["n_capitals"], metrics["word_chars"]
    ),
    "duplicate_lines": lambda metrics: try_divide(
        metrics["n_dup_lines"], metrics["n_lines"]
    ),
    "short_words": lambda metrics: try_divide(
        metrics["n_words"], metrics["word_chars"]
    ),
    "long_words": lambda metrics: 1
    - try_divide(metrics["n_words"], metrics["word_chars"]),
}

# Scores and cutoffs are quantized to integer thousandths.
_SCORE_SCALE = 1000

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class RiskBudget:
    """With probability ``confidence``, the cutoffs reject at most ``false_rejection`` of any stratum's good documents.

    The rate is relative to the good documents that pass the base rules, and assumes a randomly sampled labelled set.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1."
            )


def _count_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}+", ""))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each word 5-gram, in order, by combining word hashes into 2-, 4- and 5-gram hashes."""

    def combine_hashes(
        prefixes: Column, prefix_length: int, suffixes: Column, suffix_length: int
    ) -> Column:
        count = greatest(size(suffixes) - prefix_length, lit(0))
        return zip_with(
            F.slice(prefixes, 1, count),
            F.slice(suffixes, prefix_length + 1, count),
            lambda prefix, suffix: shiftleft(prefix, suffix_length).bitwiseXOR(suffix),
        )

    def hash_five_grams(unigrams: Column) -> Column:
        four_grams = let(
            combine_hashes(unigrams, 1, unigrams, 1),
            lambda bigrams: combine_hashes(bigrams, 2, bigrams, 2),
        )
        return combine_hashes(four_grams, 4, unigrams, 1)

    return let(transform(words, lambda word: xxhash64(word)), hash_five_grams)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once."""

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda position, index: least(position - get(positions, index - 1), lit(5)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    entries = transform(
        windows,
        lambda window, position: struct(
            window.alias("window"), position.alias("place")
        ),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(entries), find_duplicate_positions), count_covered_words)
    )


def measure(text: Column) -> Column:
    """Return a struct of the ``QUALITY_METRICS`` for a whole text. All metrics are 0 for a null or empty text.

    Only lines that contain a word are counted, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once in the text.
    """
    text = or_empty(text)

    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_chars(text, SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_ngram_words),
            "n_lines": size(lines),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
        }
        return struct(
            *[metrics[name].cast("long").alias(name) for name in QUALITY_METRICS]
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _fails_base_rules(metrics: Column) -> Column:
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    return (metrics["n_words"] < MIN_WORDS) | is_repetitive


def _quantize_scores(metrics: Column) -> dict[str, Column]:
    return {
        rule: floor(score_fn(metrics) * _SCORE_SCALE)
        for rule, score_fn in RULES.items()
    }


def max_allowed_rejections(trials: Column, rate: float, p_value: float) -> Column:
    """Return the largest k for which ``P(Binomial(trials, rate) <= k)`` is at most ``p_value``, or -1 if none exists.

    Observing at most k rejections puts the exact (Clopper-Pearson) upper bound on the true rejection rate at or below
    ``rate``. Terms are computed in log space because the first ones underflow. ``p_value`` must be less than 0.5.
    """

    def add_term(state: Column, k: Column) -> Column:
        cdf = state["total"] + exp(state["log_term"])
        log_term = state["log_term"] + log((trials - k) / (k + 1) * rate / (1 - rate))
        max_k = when(cdf <= p_value, k).otherwise(state["most"])
        return struct(
            log_term.alias("log_term"), cdf.alias("total"), max_k.alias("most")
        )

    initial_state = struct(
        (trials * math.log1p(-rate)).alias("log_term"),
        lit(0.0).alias("total"),
        lit(-1).cast("long").alias("most"),
    )
    return aggregate(
        sequence(lit(0).cast("long"), floor(trials * rate)), initial_state, add_term
    )["most"]


def _holdout_histogram(holdout: DataFrame) -> DataFrame:
    """Count ``good`` and ``bad`` texts per ``stratum``, ``rule`` and ``level``.

    Duplicate texts are counted once because they are not independent observations.
    """
    metrics_df = with_derived_columns(
        holdout, measure(col("text")), lambda metrics: {"measures": metrics}
    )
    scored_texts = metrics_df.filter(~_fails_base_rules(col("measures"))).select(
        "stratum",
        "is_good",
        xxhash64("text"),
        *[
            score.alias(rule)
            for rule, score in _quantize_scores(col("measures")).items()
        ],
    )
    rule_scores = scored_texts.distinct().unpivot(
        ["stratum", "is_good"], list(RULES), "rule", "level"
    )
    counts = count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
    return rule_scores.groupBy("stratum", "rule", "level").agg(*counts)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    budget: RiskBudget = RiskBudget(),
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Return the ``cutoff`` in thousandths and its supporting holdout counts per ``stratum`` and ``rule``.

    The error probability is split equally across strata (Bonferroni), and an exact binomial bound limits how many of
    a stratum's good texts may be rejected. That budget is split equally across rules, less one text per rule to
    account for selecting its cutoff from the data (Tukey's equivalent blocks). The guarantee then holds simultaneously
    for all cutoffs within a rule's budget. The one with the fewest holdout errors is selected and placed at the
    midpoint of the gap below the scores it rejects. A rule is omitted for a stratum if it does not reduce errors or
    there are too few labels to support it.

    Label 1 means good and 0 means bad. Other labels and null ids are ignored, a document with conflicting labels
    counts as good, and null is treated as a regular stratum.
    """
    doc_labels = labels.filter(col(label_col).isin(0, 1)).groupBy(
        col(id_col).alias("id")
    )
    doc_labels = broadcast_if_small(
        doc_labels.agg(bool_or(col(label_col) == 1).alias("is_good"))
    )
    texts = docs.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        col(stratum_col).alias("stratum"),
    )
    holdout = texts.join(doc_labels, "id")
    n_strata = max(1, holdout.select("stratum").distinct().count())

    score_desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    candidates = _holdout_histogram(holdout).select(
        "stratum",
        "rule",
        "good",
        struct(
            F.sum(col("bad") - col("good")).over(score_desc_window).alias("gain"),
            ceil((col("level") + lead("level").over(score_desc_window)) / 2).alias(
                "cutoff"
            ),
            F.sum("good").over(score_desc_window).alias("good_rejected"),
            F.sum("bad").over(score_desc_window).alias("bad_rejected"),
        ).alias("candidate"),
    )
    candidates_by_rule = candidates.groupBy("stratum", "rule").agg(
        F.sum("good").alias("good"), collect_list("candidate").alias("candidates")
    )
    stratum_budget = max_allowed_rejections(
        col("good"), budget.false_rejection, (1 - budget.confidence) / n_strata
    )
    rule_budget = floor((stratum_budget + 1) / len(RULES)) - 1
    valid_candidates = let(
        rule_budget,
        lambda limit: F.filter(
            "candidates", lambda candidate: candidate["good_rejected"] <= limit
        ),
    )
    best_cutoffs = candidates_by_rule.select(
        "stratum", "rule", "good", inline(array(array_max(valid_candidates)))
    )
    return best_cutoffs.filter(col("gain") > 0).select(
        "stratum", "rule", "cutoff", "good", "good_rejected", "bad_rejected"
    )


def _with_quality_columns(
    docs: DataFrame,
    cutoffs: DataFrame,
    text_col: str,
    stratum_col: str,
    build_columns: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns returned by ``build_columns(metrics, failed_rules)`` in one scan."""
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    cutoffs_by_stratum = cutoffs.groupBy(struct("stratum").alias("key")).agg(
        cutoff_map.alias("cutoffs")
    )
    metrics_col = unused_column_name(docs, "measures")

    def apply_cutoffs(lookup_row: Column) -> Mapping[str, Column]:
        failed_rules = [
            when(score >= lookup_row["cutoffs"][rule], rule)
            for rule, score in _quantize_scores(col(metrics_col)).items()
        ]
        return build_columns(col(metrics_col), array_compact(array(*failed_rules)))

    metrics_df = with_derived_columns(
        docs, measure(col(text_col)), lambda metrics: {metrics_col: metrics}
    )
    join_key = struct(col(stratum_col).alias("stratum"))
    return with_lookup_columns(
        metrics_df, join_key, broadcast_if_small(cutoffs_by_stratum), apply_cutoffs
    ).drop(metrics_col)


def _passes_quality_rules(metrics: Column, failed_rules: Column) -> Column:
    return ~_fails_base_rules(metrics) & (size(failed_rules) == 0)


def evaluate_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Add the ``QUALITY_METRICS``, ``base_failed``, ``failed_rules`` and ``kept`` to every row.

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or if over 20% of its
    words are in repeated 5-grams. Only the base rules apply to a stratum without cutoffs. Rows are evaluated
    independently, so duplicate rows get the same result. A score equal to its cutoff fails.
    """

    def build_report_columns(
        metrics: Column, failed_rules: Column
    ) -> Mapping[str, Column]:
        return {name: metrics[name] for name in QUALITY_METRICS} | {
            "base_failed": _fails_base_rules(metrics),
            "failed_rules": failed_rules,
            "kept": _passes_quality_rules(metrics, failed_rules),
        }

    return _with_quality_columns(
        docs, cutoffs, text_col, stratum_col, build_report_columns
    )


def drop_low_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with only the input columns."""
    kept_col = unused_column_name(docs, "kept")
    evaluated_df = _with_quality_columns(
        docs,
        cutoffs,
        text_col,
        stratum_col,
        lambda metrics, failed_rules: {
            kept_col: _passes_quality_rules(metrics, failed_rules)
        },
    )
    return evaluated_df.filter(col(kept_col)).drop(kept_col)
