"""Column helpers shared by the operators; all are built-in Spark
expressions (no Python UDFs)."""

from repopulse.functions.json import counter, field, has_key, with_json
from repopulse.functions.numeric import (
    display_round1,
    hundredths,
    mean_aggs,
    ratio_to_hundredths,
    round_half_away,
    rounded_mean,
    safe_ratio,
)
from repopulse.functions.text import (
    head_code_points,
    join_label_names,
    repo_short_name,
    split_labels,
)
from repopulse.functions.time import (
    calendar_year,
    format_extracted_at,
    idiv,
    parse_api_time,
    round_hours,
    sunday_week,
    whole_hours,
)

__all__ = [
    "calendar_year",
    "counter",
    "display_round1",
    "field",
    "format_extracted_at",
    "has_key",
    "head_code_points",
    "hundredths",
    "idiv",
    "join_label_names",
    "mean_aggs",
    "parse_api_time",
    "ratio_to_hundredths",
    "repo_short_name",
    "round_half_away",
    "round_hours",
    "rounded_mean",
    "safe_ratio",
    "split_labels",
    "sunday_week",
    "whole_hours",
    "with_json",
]
