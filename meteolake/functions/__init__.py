"""Column expressions shared by the operators (all Spark built-ins)."""

from meteolake.functions.payload import (
    decode_utf8, is_json_object, payload_fields, top_level_text,
)
from meteolake.functions.timecols import (
    date_parts, epoch_to_timestamp, seconds_between, utc_hour_start,
)
from meteolake.functions.stats import mean_of
from meteolake.functions.rules import (
    NULL_RULE_COLUMNS, TEMP_HIGH, TEMP_LOW, any_null, out_of_range, plausible_temperature,
)

__all__ = [
    "decode_utf8", "is_json_object", "payload_fields", "top_level_text",
    "date_parts", "epoch_to_timestamp", "seconds_between", "utc_hour_start",
    "mean_of", "NULL_RULE_COLUMNS", "TEMP_HIGH", "TEMP_LOW", "any_null",
    "out_of_range", "plausible_temperature",
]
