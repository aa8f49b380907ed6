"""Generic table operators. None of them knows about flights or logs."""

from tarmac.operators.cleanse import cast_columns, replace_sentinels
from tarmac.operators.joins import (
    attach_predictions,
    bounded_broadcast,
    join_group_average,
    join_observations,
    lookup_join,
    role_join,
)
from tarmac.operators.profile import (
    cleansing_funnel,
    column_quality,
    frequent_values,
    missing_counts,
    non_numeric_counts,
    non_numeric_values,
    summary_stats,
    validate_table,
    value_frequencies,
)
from tarmac.operators.relational import (
    drop_incomplete_rows,
    filter_range,
    keyed_sample,
    keyed_split,
    max_struct,
    rename_camel_case,
    sample_rows,
    top_k,
    train_test_split,
)

__all__ = [
    "bounded_broadcast",
    "cast_columns",
    "cleansing_funnel",
    "column_quality",
    "drop_incomplete_rows",
    "filter_range",
    "frequent_values",
    "join_group_average",
    "join_observations",
    "keyed_sample",
    "keyed_split",
    "lookup_join",
    "max_struct",
    "missing_counts",
    "non_numeric_counts",
    "non_numeric_values",
    "rename_camel_case",
    "role_join",
    "replace_sentinels",
    "sample_rows",
    "summary_stats",
    "top_k",
    "train_test_split",
    "validate_table",
    "value_frequencies",
]
