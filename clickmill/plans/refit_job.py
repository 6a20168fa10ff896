"""Refit saved models on current traffic, which is much cheaper than training new trees."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.models.refitting import refit_leaves
from clickmill.models.scoring import model_inputs, score
from clickmill.models.store import save_models
from clickmill.plans.feature_table import split_features
from clickmill.plans.presets import MAIN_SETTINGS
from clickmill.plans.saved_scoring import auc_by_model, load_saved_models
from clickmill.schemas import LABEL
from clickmill.session import run_concurrently
from clickmill.sources.storage import materialize, resolve_output_dir, temporary_scratch
from clickmill.sources.tables import ClickTables, create_local_df

_LEAF_KEY_SCHEMA = {"model_name": "string", "tree_no": "int", "node_no": "bigint"}
_LEAF_KEY_SCHEMA |= {
    "leaf_rows": "bigint",
    "old_value": "double",
    "new_value": "double",
}
_AUC_COMPARISON_SCHEMA = {
    "model_name": "string",
    "auc_before": "double",
    "auc_after": "double",
}


def refit_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learning_rate: float = MAIN_SETTINGS.learning_rate,
    positive_weight: float = MAIN_SETTINGS.positive_weight,
) -> DataFrame:
    """Refit the saved models' leaf values on the training split and return each leaf's old and new value.

    The original models are not modified. The refitted models are saved to ``refitted_models``, ready for scoring,
    along with a ``refitted_leaves`` table and a ``validation_auc`` table comparing AUC before and after the refit.
    """
    tables = ClickTables(spark, data_dir)
    model_dir = f"{resolve_output_dir(spark, output_dir)}/refitted_models"
    models = load_saved_models(tables)
    model_names = [model.name for model in models]
    with temporary_scratch(spark):
        features_df, _ = split_features(tables.clicks(), "train", "valid")
        features_df = materialize(
            features_df.select("split", LABEL, *model_inputs(models)),
            "labelled-features",
        )
        train_df = features_df.filter("split = 'train'")
        validation_df = features_df.filter("split = 'valid'")
        refitted_models, leaf_counts = refit_leaves(
            train_df, models, LABEL, learning_rate, positive_weight
        )
        auc_before, auc_after = run_concurrently(
            spark,
            lambda eval_models: auc_by_model(
                score(validation_df, eval_models, [LABEL]), model_names
            ),
            [models, refitted_models],
        )
    leaves = [
        (
            new.name,
            tree_no,
            node_no,
            leaf_counts[new.name, tree_no, node_no],
            old.trees[tree_no][node_no].value,
            node.value,
        )
        for old, new in zip(models, refitted_models)
        for tree_no, tree in new.trees.items()
        for node_no, node in tree.items()
        if node.feature is None
    ]
    comparison_df = create_local_df(
        spark,
        [(name, auc_before[name], auc_after[name]) for name in model_names],
        _AUC_COMPARISON_SCHEMA,
    )
    save_models(
        spark,
        refitted_models,
        model_dir,
        refitted_leaves=create_local_df(spark, leaves, _LEAF_KEY_SCHEMA),
        validation_auc=comparison_df,
    )
    return spark.read.parquet(ClickTables(spark, model_dir).path("refitted_leaves"))
