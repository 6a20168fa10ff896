"""Test that refitted leaf values match a row-by-row reference and the saved models can be used for scoring."""

import math
from collections import defaultdict
from unittest import mock

import pytest

from clickmill.models import refitting
from clickmill.models.refitting import refit_leaves
from clickmill.models.trees import Model, Node
from clickmill.plans.model_reports_sql import SAVED_MODEL_AUC
from clickmill.plans.refit_job import refit_saved_models
from clickmill.plans.saved_scoring import load_saved_models
from clickmill.plans.shared_sql import CLICKS_AND_FEATURES_CTES, build_scoring_ctes
from clickmill.sources.storage import materialize
from clickmill.sources.tables import ClickTables, create_local_df
from tests.comparison import run_sql
from tests.made_up_tables import generate_synthetic_tables, write_synthetic_tables
from tests.test_scaling import get_query_plan

TRAINING_ROWS_SQL = (
    "SELECT * FROM features WHERE split = 'train' AND is_attributed IS NOT NULL"
)
LEAF_VISITS_SQL = f"""
WITH RECURSIVE {CLICKS_AND_FEATURES_CTES}, {build_scoring_ctes(TRAINING_ROWS_SQL, "'plain', 'full'")}
SELECT model_name, tree_no, node_no, leaf.node_value, list([row_id, is_attributed]) FILTER (row_id >= 0) AS clicks
FROM model_nodes leaf JOIN saved_models USING (model_name)
LEFT JOIN visits USING (model_name, tree_no, node_no) LEFT JOIN walkers USING (row_id)
WHERE leaf.feature IS NULL AND tree_no <= use_rounds GROUP BY ALL ORDER BY tree_no"""


def refit_row_by_row(data_dir: str) -> dict[tuple, tuple]:
    margins, leaves = defaultdict(float), {}
    for name, tree_no, node_no, old_value, clicks in map(
        dict.values, run_sql(LEAF_VISITS_SQL, data_dir).to_pylist()
    ):
        terms = [
            (200 if y else 1, y, 1 / (1 + math.exp(-margins[name, row_id])))
            for row_id, y in clicks or ()
        ]
        hessian_sum = sum(w * p * (1 - p) for w, _, p in terms)
        new_value = (
            0.2 * sum(w * (y - p) for w, y, p in terms) / hessian_sum
            if hessian_sum
            else old_value
        )
        leaves[name, tree_no, node_no] = (
            len(terms),
            old_value,
            pytest.approx(new_value, rel=1e-9, abs=1e-12),
        )
        for row_id, _ in clicks or ():
            margins[name, row_id] += new_value
    return leaves


def validation_aucs(data_dir: str) -> dict[str, float]:
    aucs = run_sql(SAVED_MODEL_AUC, data_dir).to_pylist()
    return {
        row["model_name"]: pytest.approx(row["auc"])
        for row in aucs
        if row["split"] == "valid"
    }


def test_refit_matches_reference_on_typical_logs(spark, medium_dir):
    assert {
        row[:3]: row[3:] for row in refit_saved_models(spark, medium_dir).collect()
    } == refit_row_by_row(medium_dir)


def test_refit_matches_reference_and_saves_models_on_edge_cases(
    spark, odd_dir, tmp_path
):
    leaves = {
        row[:3]: row[3:]
        for row in refit_saved_models(spark, odd_dir, str(tmp_path)).collect()
    }
    assert leaves == refit_row_by_row(odd_dir)

    saved_tables = ClickTables(spark, f"{tmp_path}/refitted_models")
    models = {model.name: model for model in load_saved_models(saved_tables)}
    assert set(models) == {
        row["model_name"] for row in generate_synthetic_tables()["saved_models"]
    }
    assert all(
        models[name].trees[tree][node].value == value
        for (name, tree, node), (_, _, value) in leaves.items()
    )
    comparison_df = spark.read.parquet(saved_tables.path("validation_auc"))
    assert dict(
        comparison_df.select("model_name", "auc_before").collect()
    ) == validation_aucs(odd_dir)
    assert comparison_df.filter("auc_after != auc_before").count() == 2


@pytest.mark.parametrize("stretch_length", [1, 32])
def test_refit_uses_updated_leaf_values_of_earlier_trees(spark, stretch_length):
    df = create_local_df(
        spark,
        [(0, 1), (0, 1), (0, 0), (0, None), (9, 0)],
        {"x": "int", "label": "smallint"},
    )
    trees = {
        1: {1: Node(0.0, "x", 5.0), 2: Node(7.0)},
        4: {1: Node(0.0, "x", 99.0), 2: Node(7.0), 3: Node(3.0)},
    }
    (model,), leaf_counts = refit_leaves(
        df, [Model("m", "plain", ("x",), trees, 4)], "label", 1.0, 1.0, stretch_length
    )
    p = 1 / (1 + math.exp(-2 / 3))
    assert leaf_counts == {("m", 1, 2): 3, ("m", 4, 2): 4, ("m", 4, 3): 0}
    assert model.trees[1][2].value == pytest.approx(2 / 3)
    assert model.trees[4][2].value == pytest.approx(
        (2 - 3 * p - 0.5) / (3 * p * (1 - p) + 0.25)
    )
    assert model.trees[4][3].value == 3.0


def test_leaf_paths_are_materialized_in_blocks_without_shuffle(spark):
    bit_names = tuple(f"bit{index}" for index in range(6))
    columns = [f"getbit(id, {index}) AS {name}" for index, name in enumerate(bit_names)]
    df = spark.range(0, 640, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 1, 0) AS label", *columns
    )
    trees = {
        no: {1: Node(0.0, name, 0.5), 2: Node(0.0), 3: Node(0.0)}
        for no, name in enumerate(bit_names, 1)
    }
    materialize_calls = []

    def materialize_spy(paths_df, *args):
        materialize_calls.append(
            (paths_df.count(), "Exchange" in get_query_plan(paths_df))
        )
        return materialize(paths_df, *args)

    with mock.patch.object(refitting, "materialize", materialize_spy):
        _, leaf_counts = refit_leaves(
            df, [Model("m", "plain", bit_names, trees, 6)], "label", 0.2, 200
        )
    assert materialize_calls == [(2, False)]
    assert leaf_counts == {("m", no, leaf): 320 for no in trees for leaf in (2, 3)}


def test_refit_supports_leaf_indices_beyond_byte_range(spark):
    tree = {node_no: Node(9.0) for node_no in range(256, 512)}
    for depth in range(8):
        width = 256 >> depth
        tree |= {
            2**depth + offset: Node(0.0, "x", (offset + 0.5) * width - 0.5)
            for offset in range(2**depth)
        }
    df = spark.range(256).selectExpr("id AS x", "id % 2 AS label")
    (model,), leaf_counts = refit_leaves(
        df, [Model("m", "plain", ("x",), {1: tree}, 1)], "label", 1.0, 1.0
    )
    assert leaf_counts == {("m", 1, node_no): 1 for node_no in range(256, 512)}
    assert [model.trees[1][node_no].value for node_no in range(256, 512)] == [
        -2.0,
        2.0,
    ] * 128
