"""Column helpers built only from ``pyspark.sql.functions`` (JVM-side, codegen friendly)."""

from ledgerscope.functions.columns import (
    amount_to_double,
    field,
    integer_text_value,
    is_integer_text,
    json_fragment,
    month_label,
    month_start_of,
    nullif_empty,
    pair_json,
    positional_json,
    split_fields,
    utc_date,
    utc_month,
    value_band,
    whole_amount_value,
)

__all__ = [
    "amount_to_double",
    "field",
    "integer_text_value",
    "is_integer_text",
    "json_fragment",
    "month_label",
    "month_start_of",
    "nullif_empty",
    "pair_json",
    "positional_json",
    "split_fields",
    "utc_date",
    "utc_month",
    "value_band",
    "whole_amount_value",
]
