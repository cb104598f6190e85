"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from lakegraph.functions.columns import (
    amount_text_ok,
    date_text_ok,
    epoch_micros,
    id_text,
    iso_date_text,
    iso_timestamp_text,
    norm_code,
    ntz_literal,
    parse_amount,
    parse_date,
    property_name,
    row_fingerprint,
)

__all__ = [
    "amount_text_ok",
    "date_text_ok",
    "epoch_micros",
    "id_text",
    "iso_date_text",
    "iso_timestamp_text",
    "norm_code",
    "ntz_literal",
    "parse_amount",
    "parse_date",
    "property_name",
    "row_fingerprint",
]
