"""Small test tables that cover edge cases. All clicks, CSV lines and models are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickmill import schemas

HOT_IP = 4_294_967_295

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}
_SCHEMAS = {
    "train_log": schemas.TRAIN_LOG_SCHEMA,
    "test_log": schemas.TEST_LOG_SCHEMA,
    "train_updates": schemas.LOG_UPDATES_SCHEMA,
    "train_csv": schemas.CSV_LINES_SCHEMA,
    "test_csv": schemas.CSV_LINES_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
    "model_nodes": schemas.MODEL_NODES_SCHEMA,
}

# Just before New York's DST gap, the same day of the next month, a month boundary, and the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 1, 58),
    datetime(2023, 4, 12, 1, 58),
    datetime(2023, 3, 31, 23, 58),
    datetime(1969, 12, 31, 23, 58),
]

_EDGE_CASE_VALUES = [
    "",
    " 7 ",
    '"7"',
    '" 7"',
    ' "7"',
    "007",
    "-1",
    "+1",
    "1.0",
    "1e1",
    "x",
    "１",
    "7\t",
    "65536",
    "9" * 30,
]
_EDGE_CASE_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "2024-02-29 10:00:00",
    "2023-03-12 02:30:00",
    "2023-03-12 24:00:00",
    "2023-03-12 10:00:60",
    "2023-3-12 10:00:00",
    "2023-03-12T10:00:00",
    "2023-03-12 10:00:00.5",
    "0000-01-01 00:00:00",
    '" 2023-03-12 10:00:00 "',
]
_NOTES = [
    "",
    "plain",
    '"a, ""quoted"" note"',
    '""',
    "é жо ぬ",
    '"' + 'long,""' * 3000 + '"',
    '"open',
    'st"ray',
    '"a"b',
]


def _generate_click(rng: random.Random) -> dict:
    offset = timedelta(
        seconds=rng.choice([0, 59, 60, 61, 121, 3599, 3600, 3601, rng.randrange(9000)])
    )
    click = {
        "ip": rng.choice(
            [HOT_IP] * 4 + [None] * 2 + [rng.randrange(40) for _ in range(6)]
        ),
        "app": rng.choice([1, 1, 2, 3, 65_535, 70_000, rng.randrange(150)]),
        "device": rng.choice([1] * 8 + [0, -4]),
        "os": rng.randrange(3),
        "channel": rng.choice([5, 6, rng.randrange(400)]),
        "click_time": rng.choice(_BASE_TIMESTAMPS)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 1, 999_999])),
    }
    click["is_attributed"] = int(rng.random() < (0.7 if click["app"] == 2 else 0.05))
    return {
        name: None if rng.random() < 0.04 else value for name, value in click.items()
    }


def _generate_log(rng: random.Random, num_rows: int) -> list[dict]:
    clicks = [_generate_click(rng) for _ in range(num_rows)]
    clicks = [rng.choice(clicks) if rng.random() < 0.1 else click for click in clicks]
    seq_numbers = [*rng.sample(range(-500, 5000), num_rows - 2), 2**62, 2**62 + 1]
    click_ids = rng.sample(range(10 * num_rows), num_rows)
    return [
        click | {"seq": seq, "click_id": click_id}
        for click, seq, click_id in zip(clicks, seq_numbers, click_ids)
    ]


def _generate_updates(rng: random.Random, train_rows: list[dict]) -> list[dict]:
    seq_numbers = (
        [row["seq"] for row in rng.sample(train_rows, 50)]
        + list(range(6000, 6030))
        + [train_rows[0]["seq"]] * 40
    )
    rows = [
        _generate_click(rng) | {"seq": rng.choice(seq_numbers)} for _ in range(150)
    ] + rng.sample(train_rows, 15)
    updates = [row | {"update_no": update_no} for update_no, row in enumerate(rows)]
    return rng.sample(updates + updates[::9], len(updates) + len(updates[::9]))


def _generate_csv_line(rng: random.Random, header: str) -> str:
    values = {
        name: str(rng.randrange(2 if name == "is_attributed" else 60))
        for name in schemas.VALUE_LIMITS
    }
    values |= {
        "click_time": f"2023-05-30 0{rng.randrange(10)}:00:00",
        "note": rng.choice(_NOTES[:3] * 5 + _NOTES),
    }
    for name in rng.sample(sorted(values), rng.choice([0, 0, 0, 1, 2])):
        values[name] = rng.choice(
            _EDGE_CASE_TIMESTAMPS if name == "click_time" else _EDGE_CASE_VALUES
        )
    line = ",".join(values.get(name.strip('"'), "1") for name in header.split(","))
    return rng.choice([line] * 25 + ["", " ", header, line + ",", line[:9]])


def _generate_csv_files(rng: random.Random, last_column: str) -> list[dict]:
    default_header = f"ip,app,device,os,channel,click_time,{last_column}"
    files = {
        "b.csv": (default_header, 300),
        "Z.csv": (f'note,{last_column},"click_time",channel,os,device,app,ip', 250),
        "é.csv": (f"{default_header},note,note", 60),
        "only_header.csv": (default_header, 0),
        "lacks_channel.csv": (default_header.replace("channel,", ""), 5),
        "twice_ip.csv": (f"{default_header},ip", 5),
        "padded_name.csv": (f" {default_header}", 5),
        "upper_case.csv": (default_header.upper(), 5),
        "open_quote.csv": (f'{default_header},"note', 5),
        "empty_header.csv": ("", 5),
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, (header, num_rows) in files.items()
        for line_no, text in enumerate(
            [header, *(_generate_csv_line(rng, header) for _ in range(num_rows))], 1
        )
    ]


def _generate_model_nodes(
    rng: random.Random, model_name: str, tree_numbers: list[int]
) -> list[dict]:
    """Generate unbalanced trees with missing nodes, empty category lists, and unknown or wrong-case feature names."""
    features = [
        "app",
        "channel",
        "os",
        "hour",
        "nextclick",
        "nextclick_shift",
        "x1",
        "x6",
        "ip_app_os_var",
        "APP",
    ]
    return [
        {
            "model_name": model_name,
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": (
                rng.choice(features)
                if rng.random() < (0.85 if node_no < 4 else 0.15)
                else None
            ),
            "threshold": rng.choice([0.0, 0.5, 1.0, 2.0, 5.0, 60.0]),
            "categories": rng.choice([None, None, None, [], [2], [1, 5, None, 65_535]]),
            "missing_left": rng.random() < 0.5,
            "node_value": rng.randrange(-4096, 4096) / 8192,
            "gain": rng.random(),
        }
        for tree_no in tree_numbers
        for node_no in range(1, 12)
        if rng.random() < 0.93
    ]


def generate_synthetic_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all seven tables. About a third of the clicks share one IP, and a fifth have a null IP."""
    rng = random.Random(seed)
    train_rows = _generate_log(rng, 900)
    models = {
        "long": ("full", 6, list(range(1, 25))),
        "gaps in/it=1%": ("plain", 12, [2, 3, 7, 12, 13, 40]),
        "007": ("plain", 0, [1, 2]),
        "treeless": ("plain", 5, []),
    }
    trees_by_model = {
        name: tree_numbers for name, (_, _, tree_numbers) in models.items()
    } | {"unlisted": [1]}
    return {
        "train_log": train_rows,
        "test_log": _generate_log(rng, 300),
        "train_updates": _generate_updates(rng, train_rows),
        "train_csv": _generate_csv_files(rng, "is_attributed"),
        "test_csv": _generate_csv_files(rng, "click_id"),
        "saved_models": [
            {"model_name": name, "recipe": recipe, "use_rounds": rounds}
            for name, (recipe, rounds, _) in models.items()
        ],
        "model_nodes": [
            node
            for name, tree_numbers in trees_by_model.items()
            for node in _generate_model_nodes(rng, name, tree_numbers)
        ],
    }


def write_synthetic_tables(data_dir: Path, **overrides: list[dict]) -> str:
    """Write the tables to ``data_dir`` as Parquet, replacing the rows of any table named in ``overrides``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (generate_synthetic_tables() | overrides).items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in _SCHEMAS[name].items()
            ]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
