"""Helpers for building small synthetic corpora that cover edge cases."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from clickmill.sources.tables import create_local_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "_key",
    "_note",
    "_salt",
    "_value",
    "size",
    "copies",
    "count",
    "position",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "ÉCOLE école \U0001f600 \u00a0 x\x1cy",
    "\n\n",
    "\x00",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghijklmnopqrstuvwxyzß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
        | {"tags": create_map(lit("a"), lit(1))}
    )


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (id, text[, lang[, source]]) tuples and add the conflicting columns."""
    padded_rows = [(*row, *[None] * (len(DOCUMENT_SCHEMA) - len(row))) for row in rows]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert set(input_df.columns) <= set(result_df.columns) and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    assert set(
        collect_row_counts(result_df, *[f"`{name}`" for name in CONFLICTING_COLUMNS])
    ) == {("extra",) * len(CONFLICTING_COLUMNS)}


def assert_native_plan(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
