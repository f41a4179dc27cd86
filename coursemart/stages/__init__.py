"""Intermediate stages of the five marts as standalone jobs, for tracing incorrect values."""

from coursemart.stages.activity import (
    cast_key,
    count_users,
    filter_trailing_days,
    group_by_period,
    join_stats_course,
    sum_reads_writes,
    tag_grain,
    trailing_cutoff,
    union_grains,
)
from coursemart.stages.catalog import (
    ancestor_columns,
    drop_columns,
    epoch_to_timestamp,
    join_ancestor_names,
    join_course_category,
    max_path_depth,
    path_element,
    path_length,
    rename_columns,
    split_path,
)
from coursemart.stages.events import decode_context, filter_component, format_local_time
from coursemart.stages.roster import (
    cast_numeric_text,
    cast_to_text,
    convert_time_columns,
    fill_defaults,
    filter_active_users,
    join_enrolments,
    select_columns,
    zero_epoch_to_null,
)

__all__ = [
    "ancestor_columns",
    "cast_key",
    "cast_numeric_text",
    "cast_to_text",
    "convert_time_columns",
    "count_users",
    "decode_context",
    "drop_columns",
    "epoch_to_timestamp",
    "fill_defaults",
    "filter_active_users",
    "filter_component",
    "filter_trailing_days",
    "format_local_time",
    "group_by_period",
    "join_ancestor_names",
    "join_course_category",
    "join_enrolments",
    "join_stats_course",
    "max_path_depth",
    "path_element",
    "path_length",
    "rename_columns",
    "select_columns",
    "split_path",
    "sum_reads_writes",
    "tag_grain",
    "trailing_cutoff",
    "union_grains",
    "zero_epoch_to_null",
]
