"""Convert chat logs to training text using only DataFrame operations.

A service that logs every request records the full conversation history each time. These snapshots are deduplicated
first: a conversation is dropped if its hash matches the rolling hash of a prefix of another conversation.

A log has one row per turn: ``conv_id``, ``turn`` (increasing within a conversation), ``role`` and ``text``.
Conversations are processed in *parts* of consecutive turns, so a very long one never has to fit in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    lag,
    length,
    lit,
    max_by,
    md5,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.llm.rows import nulls_last, cast_join_key
from clickmill.llm.text import or_empty
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.ranking import with_counts_above
from clickmill.sources.storage import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing`` and newline.

    The model is trained on the text and closing marker of ``trained_role`` turns.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def _extract_turns(chat_log: DataFrame) -> DataFrame:
    """Select each turn's ``conversation``, ``order`` (sort key within the conversation), ``role`` and ``text``."""
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    text = or_empty(col("text")).alias("text")
    sort_key = struct("turn", role, unhex(md5(text)).alias("digest"))
    return chat_log.select(
        nulls_last(col("conv_id")).alias("conversation"),
        sort_key.alias("order"),
        role,
        text,
    )


def _build_slot_assigner(
    digests: DataFrame, turns_per_part: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that replaces each turn's ``conversation`` with a ``slot`` struct of conversation and part.

    Turn numbers may be null, tied or sparse, so parts are derived from ranks computed over range partitions.
    Only turns of long conversations are ranked and shuffled to assign their part.
    """
    turn_counts = digests.groupBy("conversation").count()
    long_conversations = broadcast_if_small(
        turn_counts.filter(col("count") > turns_per_part).select("conversation")
    )
    to_rank = digests.withColumns({"score": col("order"), "one": lit(1)})
    ranked = with_counts_above(
        to_rank.join(long_conversations, "conversation", "left_semi"),
        ["conversation"],
        ["one"],
    )
    part = floor((col("one_total") - col("one_above") - 1) / turns_per_part)
    parts = materialize(
        ranked.select("conversation", "order", part.alias("part")), "turn-parts"
    )

    def with_slot(turns: DataFrame) -> DataFrame:
        single_part = turns.join(
            long_conversations, "conversation", "left_anti"
        ).withColumn("part", lit(0))
        multi_part = turns.join(long_conversations, "conversation", "left_semi").join(
            parts, ["conversation", "order"]
        )
        return (
            single_part.unionByName(multi_part)
            .withColumn("slot", struct("conversation", "part"))
            .drop("conversation", "part")
        )

    return with_slot


def _cumulative_slot_window(order_col: str = "order") -> WindowSpec:
    return (
        Window.partitionBy("slot")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _prefix_hashes(digests: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each distinct turn's ``position`` and ``prefix``, a 128-bit hash of the conversation through that turn.

    The prefix hash is the XOR of per-turn hashes, so only one aggregate per part is carried between parts.
    """
    position = col("slot.part") * turns_per_part + count("*").over(
        _cumulative_slot_window()
    )
    turn_hashes = [
        xxhash64(lit(name), "position", "order.role", "order.digest").alias(name)
        for name in _HASH_COLUMNS
    ]
    turns = materialize(
        digests.withColumn("position", position).select(
            "slot", "position", *turn_hashes
        ),
        "turn-hashes",
    )

    conversation_window = Window.partitionBy("slot.conversation").orderBy("slot.part")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    part_hashes = turns.groupBy("slot").agg(
        *[bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    )
    preceding_hash = struct(
        *[
            zeroifnull(bit_xor(name).over(preceding_window)).alias(name)
            for name in _HASH_COLUMNS
        ]
    )
    cumulative_window = _cumulative_slot_window("position")
    prefix = [
        col("carried")[name]
        .bitwiseXOR(bit_xor(name).over(cumulative_window))
        .alias(name)
        for name in _HASH_COLUMNS
    ]
    hashed = turns.join(
        part_hashes.select("slot", preceding_hash.alias("carried")), "slot"
    )
    return materialize(
        hashed.select("slot", "position", struct(*prefix).alias("prefix")),
        "prefix-hashes",
    )


def _maximal_slots(prefixes: DataFrame) -> DataFrame:
    """Return the slots left after prefix deduplication, each with its conversation's count in the log (``n_copies``)."""
    prefixes = prefixes.withColumn("conversation", col("slot.conversation"))
    full_hashes = prefixes.groupBy("conversation").agg(
        max_by("prefix", "position").alias("prefix")
    )
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    # A conversation is a proper prefix of another if more conversations contain its hash than end with it.
    prefix_counts = prefixes.groupBy("prefix").count().toDF("reached", "count")
    is_proper_prefix = (col("prefix") == col("reached")) & (
        col("count") > col("n_copies")
    )
    maximal = deduplicated.join(prefix_counts, is_proper_prefix, "left_anti")
    return (
        prefixes.select("conversation", "slot")
        .distinct()
        .join(maximal, "conversation")
        .select("slot", "n_copies")
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    is_duplicate = (
        lag("order")
        .over(Window.partitionBy("slot").orderBy("order"))
        .eqNullSafe(col("order"))
    )
    turns = turns.withColumn("is_repeat", is_duplicate).filter(~col("is_repeat"))
    body = concat("text", lit(template.closing))
    turns = turns.withColumn(
        "written", concat(lit(template.opening), "role", lit("\n"), body, lit("\n"))
    )
    turns = turns.withColumn(
        "end", F.sum(length("written")).over(_cumulative_slot_window()) - 1
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    raw_turn = concat("role", lit("\n"), "text")
    return turns.groupBy("slot").agg(
        count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        concat_ws(
            "", sort_array(collect_list(struct("end", "written")))["written"]
        ).alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
        bool_or(
            raw_turn.contains(template.opening) | raw_turn.contains(template.closing)
        ).alias("has_markers"),
    )


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the smallest ``conv_id`` among duplicates.

    Returns one row per conversation and zero-based ``part`` of at most ``turns_per_part`` turns. Concatenating the
    parts in order gives the full conversation. Each row also has ``n_turns``, ``n_copies`` (how many times the full
    conversation was logged), ``trained_spans`` (start and exclusive end offsets in ``text``, in code points) and
    ``has_markers``, which is true if an input turn contains a template marker and could spoof another turn.

    Conversations are compared by role and text, not by turn number. Null text is treated as empty, a null role as
    ``unknown``, and a null ``conv_id`` as a regular conversation. Null turn numbers sort first, ties are broken
    by role and then by the MD5 of the text, and duplicate rows count once.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    digests = materialize(
        _extract_turns(chat_log).select("conversation", "order").distinct(),
        "turn-digests",
    )
    with_slot = _build_slot_assigner(digests, turns_per_part)
    turns = with_slot(_extract_turns(chat_log))
    maximal_slots = _maximal_slots(_prefix_hashes(with_slot(digests), turns_per_part))
    rendered = _render_turns(
        turns.withColumn(
            "slot", cast_join_key(col("slot"), maximal_slots, "slot")
        ).join(maximal_slots, "slot"),
        template,
    )
    return rendered.select(
        col("slot.conversation.value").alias("conv_id"),
        "slot.part",
        *rendered.columns[1:]
    )
