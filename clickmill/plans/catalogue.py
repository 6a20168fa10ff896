"""Click feature definitions and the predictor lists that models are trained on.

Saved models reference features by name, so even misleading names are kept:
``ip_tchan_count`` is a variance, and ``n_channels`` counts clicks.
"""

from clickmill.operators.group_stats import (
    Count,
    DistinctCount,
    Mean,
    SmallIntVariance,
    attributed_rate,
)
from clickmill.operators.sequences import Earlier, NextGap
from clickmill.schemas import KEY_COLUMNS

# Clicks that share this key are treated as one user clicking on one ad.
CLICK_KEY = ("ip", "app", "device", "os")
DEVICE_KEY = ("ip", "device", "os")

DISTINCT_COUNTS = (
    DistinctCount("x0", ("ip",), "channel"),
    DistinctCount("x2", ("ip", "day"), "hour"),
    DistinctCount("x3", ("ip",), "app"),
    DistinctCount("x4", ("ip", "app"), "os"),
    DistinctCount("x5", ("ip",), "device"),
    DistinctCount("x6", ("app",), "channel"),
    DistinctCount("x8", DEVICE_KEY, "app"),
)
RUNNING_COUNTS = (Earlier("x1", DEVICE_KEY), Earlier("x7", ("ip",)))
ROW_COUNTS = (
    Count("ip_tcount", ("ip", "day", "hour")),
    Count("ip_app_count", ("ip", "app")),
    Count("ip_app_os_count", ("ip", "app", "os")),
)
MOMENTS = (
    SmallIntVariance("ip_tchan_count", ("ip", "day", "channel"), "hour"),
    SmallIntVariance("ip_app_os_var", ("ip", "app", "os"), "hour"),
    SmallIntVariance("ip_app_channel_var_day", ("ip", "app", "channel"), "day"),
    Mean("ip_app_channel_mean_hour", ("ip", "app", "channel"), "hour"),
)
NEXT_CLICK = NextGap("nextclick", CLICK_KEY, "second")
GAP_COLUMNS = ("nextclick", "nextclick_shift")
PREDICTOR_FEATURES = (
    *DISTINCT_COUNTS,
    *RUNNING_COUNTS,
    *ROW_COUNTS,
    *MOMENTS,
    NEXT_CLICK,
)

# These include a click's own label (target leakage), so they are reported but never used as predictors.
ATTRIBUTED_RATES = tuple(attributed_rate(key) for key in KEY_COLUMNS)

# The baseline's only engineered feature, counted separately for the train and test logs.
HOURLY_CLICKS = Count("n_channels", ("ip", "day", "hour", "is_test"), "channel")

# Model inputs, in their fixed order.
CATEGORICAL_PREDICTORS = ("app", "device", "os", "channel", "hour", "day")
PREDICTORS = (
    *GAP_COLUMNS,
    *CATEGORICAL_PREDICTORS,
    "ip_tcount",
    "ip_tchan_count",
    "ip_app_count",
    "ip_app_os_count",
    "ip_app_os_var",
    "ip_app_channel_var_day",
    "ip_app_channel_mean_hour",
    *(f"x{index}" for index in range(9)),
)
NUMERIC_PREDICTORS = tuple(
    name for name in PREDICTORS if name not in CATEGORICAL_PREDICTORS
)
BASELINE_PREDICTORS = (*CATEGORICAL_PREDICTORS, HOURLY_CLICKS.name)

# Categorical codes and per-IP counts. Their values are usually small, so they are packed before a shuffle.
SMALL_INT_PREDICTORS = (
    *CATEGORICAL_PREDICTORS,
    *(
        feature.name
        for feature in (*DISTINCT_COUNTS, *ROW_COUNTS, *RUNNING_COUNTS)
        if "ip" in feature.keys
    ),
)

# Training weight of the positive class (converting clicks). All other clicks have weight 1.
POSITIVE_WEIGHT = 200

# Storage type of each feature in the compact table.
COMPACT_TYPES = {
    **dict.fromkeys(["x0", "x2", "x3", "x4"], "uint8"),
    **dict.fromkeys(["x5", "ip_tcount", "ip_app_count", "ip_app_os_count"], "uint16"),
    **dict.fromkeys(["x1", "x6", "x7", "x8"], "uint32"),
    **dict.fromkeys([*(moment.name for moment in MOMENTS), *GAP_COLUMNS], "float32"),
}

FEATURE_FAMILIES = {
    "counts": tuple(feature.name for feature in ROW_COUNTS),
    "distinct": tuple(feature.name for feature in DISTINCT_COUNTS),
    "running": tuple(feature.name for feature in RUNNING_COUNTS),
    "moments": tuple(feature.name for feature in MOMENTS),
    "gaps": GAP_COLUMNS,
    "categories": CATEGORICAL_PREDICTORS,
}
