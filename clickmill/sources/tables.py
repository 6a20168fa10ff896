"""Table readers that select columns by name and apply the declared types."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.operators.splits import combine_logs
from clickmill.sources.storage import exists


def read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet table and cast it to ``schema``. Extra columns are dropped; missing columns raise an error."""
    casts = [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
    return spark.read.parquet(path).selectExpr(*casts)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read an incrementally written table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: schemas.Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model nodes or metrics, using Arrow to avoid Python tasks."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


@dataclass(frozen=True)
class ClickTables:
    """Reader for a data folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def train_log(self) -> DataFrame:
        """Read the labelled clicks. Ascending ``seq`` gives file order."""
        return read_table(self.spark, self.path("train_log"), schemas.TRAIN_LOG_SCHEMA)

    def test_log(self) -> DataFrame:
        """Read the clicks to score, identified by ``click_id``."""
        return read_table(self.spark, self.path("test_log"), schemas.TEST_LOG_SCHEMA)

    def clicks(self) -> DataFrame:
        """Return the union of the train and test logs, with an ``is_test`` flag."""
        return combine_logs(self.train_log(), self.test_log())

    def train_updates(self) -> DataFrame:
        """Read late-arriving and corrected rows for the labelled log. A higher ``update_no`` is newer."""
        return read_table(
            self.spark, self.path("train_updates"), schemas.LOG_UPDATES_SCHEMA
        )

    def train_csv(self) -> DataFrame:
        """Read the raw lines of the labelled CSV files."""
        return read_table(self.spark, self.path("train_csv"), schemas.CSV_LINES_SCHEMA)

    def test_csv(self) -> DataFrame:
        """Read the raw lines of the unlabelled CSV files."""
        return read_table(self.spark, self.path("test_csv"), schemas.CSV_LINES_SCHEMA)

    def saved_models(self) -> DataFrame:
        """Read the model metadata, one row per saved model."""
        return read_table(
            self.spark, self.path("saved_models"), schemas.SAVED_MODELS_SCHEMA
        )

    def model_nodes(self) -> DataFrame:
        """Read the saved models' trees, one row per node."""
        return read_table(
            self.spark, self.path("model_nodes"), schemas.MODEL_NODES_SCHEMA
        )
