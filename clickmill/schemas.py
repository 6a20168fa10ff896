"""Schemas of the tables that the library reads."""

from collections.abc import Mapping

Schema = Mapping[str, str]

CODE_COLUMNS = ("app", "device", "os", "channel")
KEY_COLUMNS = ("ip", *CODE_COLUMNS)
LABEL = "is_attributed"

# Sort key for file order in the combined log: labelled clicks first, then by sequence number within each log.
FILE_ORDER = ("is_test", "seq")

# Spark has no unsigned integers, so each unsigned type is widened to the next larger signed type.
CLICK_SCHEMA: Schema = {
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp_ntz",
}
LABELLED_CLICK_SCHEMA: Schema = {**CLICK_SCHEMA, LABEL: "smallint"}
UNLABELLED_CLICK_SCHEMA: Schema = {**CLICK_SCHEMA, "click_id": "bigint"}

# Maximum valid value of each integer column; the minimum is 0.
VALUE_LIMITS = {
    "ip": 4_294_967_295,
    "app": 65_535,
    "device": 65_535,
    "os": 65_535,
    "channel": 65_535,
    LABEL: 1,
    "click_id": 4_294_967_295,
}

TRAIN_LOG_SCHEMA: Schema = {"seq": "bigint", **LABELLED_CLICK_SCHEMA}
TEST_LOG_SCHEMA: Schema = {"seq": "bigint", "click_id": "bigint", **CLICK_SCHEMA}
LOG_UPDATES_SCHEMA: Schema = {**TRAIN_LOG_SCHEMA, "update_no": "bigint"}
CSV_LINES_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

SAVED_MODELS_SCHEMA: Schema = {
    "model_name": "string",
    "recipe": "string",
    "use_rounds": "int",
}
MODEL_NODES_SCHEMA: Schema = {
    "model_name": "string",
    "tree_no": "int",
    "node_no": "bigint",
    "feature": "string",
    "threshold": "double",
    "categories": "array<int>",
    "missing_left": "boolean",
    "node_value": "double",
    "gain": "double",
}
MODEL_SCORES_SCHEMA: Schema = {
    "model_name": "string",
    "seq": "bigint",
    "click_id": "bigint",
    "margin": "double",
    "score": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
