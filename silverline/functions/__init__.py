"""Column functions. Every helper returns a built-in Spark expression, so it
stays inside whole-stage code generation and works in batch and streaming."""

from silverline.functions.columns import (
    date_and_hour,
    day_order,
    days_between,
    field_or_default,
    field_path,
    is_json_object,
    is_non_empty,
    joined_text,
    json_decode,
    json_encode,
    parse_utc_timestamp,
    rescale,
    round_ratio_half_up,
    strip_suffix,
    text_date,
    to_number_or_null,
    utc_date,
    weekday_name,
    weekday_of_order,
)

__all__ = [
    "date_and_hour",
    "day_order",
    "days_between",
    "field_or_default",
    "field_path",
    "is_json_object",
    "is_non_empty",
    "joined_text",
    "json_decode",
    "json_encode",
    "parse_utc_timestamp",
    "rescale",
    "round_ratio_half_up",
    "strip_suffix",
    "text_date",
    "to_number_or_null",
    "utc_date",
    "weekday_name",
    "weekday_of_order",
]
