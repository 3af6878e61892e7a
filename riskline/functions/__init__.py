"""Column expressions shared by batch and streaming jobs."""

from riskline.functions.text import parse_decimal_text, normalize_label, is_missing
from riskline.functions.keys import holdout_bucket
from riskline.functions.wire import (
    decode_wire, wire_fields, encode_wire, wire_field_status, coerce_wire, json_entries,
)

__all__ = [
    "parse_decimal_text", "normalize_label", "is_missing", "holdout_bucket",
     "decode_wire", "encode_wire", "wire_field_status", "coerce_wire",
    "json_entries", "wire_fields",
]
