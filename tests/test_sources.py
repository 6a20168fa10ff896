"""Test file reads and writes, and the storage state after failures and reruns."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col

from clickmill import schemas
from clickmill.sources import storage
from clickmill.sources.cache import fingerprint
from clickmill.sources.csv_lines import read_lines
from clickmill.sources.tables import read_table, create_local_df
from tests.stops import list_scratch_entries

KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}
SCORES_SCHEMA = {"seq": "bigint", "click_id": "bigint", "score": "double"}


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files = {
        name: [
            f"{name} line {line_no}" if line_no % 50 else ""
            for line_no in range(1, size)
        ]
        for name, size in [("a b+c%.csv", 90), ("b.csv", 1500), ("c.csv.gz", 40)]
    }
    (tmp_path / "a b+c%.csv").write_bytes(
        "\r\n".join(files["a b+c%.csv"]).encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_text("\n".join(files["b.csv"]) + "\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\n".join(files["c.csv.gz"]).encode())
    )
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == expected


def test_read_table_resolves_columns_by_name(spark, tmp_path):
    spark.sql("SELECT 'extra' AS note, 7L AS value, 1S AS key").write.parquet(
        path := str(tmp_path / "table")
    )
    assert read_table(spark, path, KEY_VALUE_SCHEMA).collect() == [(1, "7")]
    with pytest.raises(AnalysisException, match="seq"):
        read_table(spark, path, schemas.TRAIN_LOG_SCHEMA)


def test_failed_write_preserves_existing_table(spark, tmp_path):
    storage.write_table(spark.range(3), path := str(tmp_path / "table"))
    with pytest.raises(Exception, match="made-up failure"):
        storage.write_table(
            spark.range(9).filter(
                assert_true(col("id") < 5, "made-up failure").isNull()
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 3


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    path = storage.scratch_path(spark, "anything")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_fingerprint_depends_only_on_content(spark):
    def fingerprint_rows(rows):
        return fingerprint(create_local_df(spark, rows, {"a": "int", "b": "int"}))

    rows = [(1, None), (2, 3)]
    assert fingerprint_rows(rows) == fingerprint_rows(rows[::-1])
    variants = [
        [(None, 1), (2, 3)],
        [(1, 3), (2, None)],
        [(1, None)] * 2,
        [(2, 3)] * 2,
        [],
    ]
    assert len({fingerprint_rows(dataset) for dataset in [rows, *variants]}) == 6


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    rolling_checkpoint = storage.RollingCheckpoint(spark)
    initial_df = storage.checkpoint(spark.range(3))
    initial_entries, df = list_scratch_entries(spark), initial_df
    for _ in range(3):
        df = rolling_checkpoint.advance(df.withColumn("id", col("id") + 1))
    assert len(list_scratch_entries(spark) - initial_entries) == 1
    assert sorted(row.id for row in initial_df.union(df).collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    rolling_checkpoint.close()
    assert list_scratch_entries(spark) <= initial_entries
