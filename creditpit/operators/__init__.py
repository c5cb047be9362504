"""DataFrame → DataFrame operators: columns, dedupe, quality, quantiles, time, profiling, model."""

from creditpit.operators.columns import (
    columns_of_kind,
    drop_null_keys,
    enforce_schema,
    fill_columns,
    fill_numeric,
    filter_mob,
    filter_snapshot,
    project,
    unpivot_values,
)
from creditpit.operators.dedupe import dedupe
from creditpit.operators.quality import (
    Rule,
    anomaly_report,
    impute_constant,
    impute_median,
    is_invalid,
    severity,
    winsorize,
)
from creditpit.operators.quantiles import approx_quantiles, exact_quantiles, interpolated_quantiles
from creditpit.operators.temporal import (
    asof_join,
    asof_keys,
    asof_rolling_join,
    build_spine,
    build_timeline,
    forward_fill,
    point_in_time_features,
    rolling_aggregates,
    temporal_split,
)

__all__ = [
    "Rule", "anomaly_report", "approx_quantiles", "asof_join", "asof_keys", "asof_rolling_join",
    "build_spine", "build_timeline", "columns_of_kind", "dedupe", "drop_null_keys",
    "enforce_schema", "exact_quantiles", "fill_columns", "fill_numeric", "filter_mob",
    "filter_snapshot", "forward_fill", "impute_constant", "impute_median",
    "interpolated_quantiles", "is_invalid", "point_in_time_features", "project",
    "rolling_aggregates", "severity", "temporal_split", "unpivot_values", "winsorize",
]
