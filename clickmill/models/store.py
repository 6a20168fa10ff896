"""Model persistence using the ``saved_models`` (one row per model) and ``model_nodes`` (one row per node) tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number

from clickmill import schemas
from clickmill.models.boosting import Fit
from clickmill.models.trees import Model, Node
from clickmill.session import run_concurrently
from clickmill.sources.cache import register_input, digest
from clickmill.sources.storage import publishing, read_json, write_json
from clickmill.sources.tables import ClickTables, create_local_df

# Every task gets a copy of the models it scores with, so their size is checked when they are loaded.
MAX_MODEL_NODES = 2_000_000


def _collect_checked(df: DataFrame) -> list[dict]:
    table = df.limit(MAX_MODEL_NODES + 1).toArrow()
    if len(table) > MAX_MODEL_NODES:
        raise ValueError(
            f"The models have over {MAX_MODEL_NODES} nodes; load fewer of them at a time."
        )
    return table.to_pylist()


def load_models(
    models_df: DataFrame,
    nodes_df: DataFrame,
    recipes: Mapping[str, Sequence[str]],
    fallback: Sequence[str] = (),
) -> list[Model]:
    """Load the models in ``models_df``, sorted by name.

    ``recipes`` maps each recipe to its predictors. Models with an unknown recipe use ``fallback``.
    """
    model_rows = sorted(
        _collect_checked(models_df), key=lambda model: model["model_name"]
    )
    trees = defaultdict(lambda: defaultdict(dict))
    for row in _collect_checked(
        nodes_df.filter(
            col("model_name").isin([model["model_name"] for model in model_rows])
        )
    ):
        categories = row["categories"]
        trees[row["model_name"]][row["tree_no"]][row["node_no"]] = Node(
            value=row["node_value"],
            feature=row["feature"],
            threshold=row["threshold"],
            categories=(
                None
                if categories is None
                else tuple(value for value in categories if value is not None)
            ),
            missing_left=row["missing_left"],
            gain=row["gain"],
        )
    return [
        Model(
            name=model["model_name"],
            recipe=model["recipe"],
            predictors=tuple(recipes.get(model["recipe"], fallback)),
            trees=dict(sorted(trees[model["model_name"]].items())),
            use_rounds=model["use_rounds"],
        )
        for model in model_rows
    ]


def _write_tables(
    spark: SparkSession,
    models: Sequence[Model],
    path: str,
    extra_tables: Mapping[str, DataFrame],
) -> None:
    model_rows = [(model.name, model.recipe, model.use_rounds) for model in models]
    node_rows = [
        (
            model.name,
            tree_no,
            node_no,
            feature,
            threshold,
            categories,
            missing_left,
            value,
            gain,
        )
        for model in models
        for tree_no, tree in model.trees.items()
        for node_no, (
            value,
            feature,
            threshold,
            categories,
            missing_left,
            gain,
        ) in tree.items()
    ]
    tables = {
        "saved_models": create_local_df(spark, model_rows, schemas.SAVED_MODELS_SCHEMA),
        "model_nodes": create_local_df(spark, node_rows, schemas.MODEL_NODES_SCHEMA),
        **extra_tables,
    }
    target = ClickTables(spark, path)
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(target.path(name)), tables
    )


def save_models(
    spark: SparkSession, models: Sequence[Model], path: str, **extra_tables: DataFrame
) -> None:
    """Publish the models and any related tables to a single directory that ``ClickTables`` can read."""
    with publishing(spark, path) as staging_path:
        _write_tables(spark, models, staging_path, extra_tables)


def save_fit(spark: SparkSession, fit: Fit, path: str) -> None:
    """Save a fitted model as ``save_models`` does, and write its predictors and validation curves to ``fit.json``."""
    with publishing(spark, path) as staging_path:
        _write_tables(spark, [fit.model], staging_path, {})
        curves = {
            "valid_auc": list(fit.valid_auc.values()),
            "valid_loss": list(fit.valid_loss.values()),
        }
        write_json(
            spark,
            {"predictors": fit.model.predictors, **curves},
            f"{staging_path}/fit.json",
        )


def load_fit(spark: SparkSession, path: str) -> Fit | None:
    """Load a fit written by ``save_fit``, or return None if the write did not complete."""
    metadata = read_json(spark, f"{path}/fit.json")
    tables = ClickTables(spark, path)
    if metadata is None:
        return None
    (model,) = load_models(
        tables.saved_models(), tables.model_nodes(), {}, metadata["predictors"]
    )
    return Fit(
        model,
        *(
            dict(enumerate(metadata.get(curve, ()), 1))
            for curve in ("valid_auc", "valid_loss")
        ),
    )


def bind_scores_to_models(
    spark: SparkSession, path: str, models: Sequence[Model]
) -> None:
    """Register ``models`` as the source of the scores at ``path``, or raise if different models produced them."""
    trees = [
        (model.name, [sorted(tree.items()) for tree in model.in_use().trees.values()])
        for model in models
    ]
    register_input(spark, path, "model-set", digest(trees))


def split_counts(models: DataFrame, nodes: DataFrame, top_n: int) -> DataFrame:
    """Return each model's ``top_n`` features by split count, with their total gain and split share.

    Only the trees used for scoring are counted.
    """
    splits = nodes.join(models, "model_name").filter(
        isnotnull("feature") & (col("tree_no") <= col("use_rounds"))
    )
    feature_stats = splits.groupBy("model_name", "feature").agg(
        count("*").alias("splits"), F.sum("gain").alias("total_gain")
    )
    model_window = Window.partitionBy("model_name")
    ranked = feature_stats.withColumns(
        {
            "split_share": col("splits") / F.sum("splits").over(model_window),
            "importance_rank": row_number().over(
                model_window.orderBy(desc("splits"), "feature")
            ),
        }
    )
    return ranked.filter(col("importance_rank") <= top_n)
