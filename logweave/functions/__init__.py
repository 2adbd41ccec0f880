"""Column expressions used by the operators. All run inside the JVM."""

from logweave.functions.headers import last_header
from logweave.functions.integers import is_int64_text, int64_or_null
from logweave.functions.json import (
    is_json_object,
    json_field_text,
    json_field_present,
    json_field_is_null,
    is_delete_payload,
    parse_payload,
)
from logweave.functions.murmur import murmur2, kafka_partition
from logweave.functions.regex import full_match, route_topic, first_matching_rule
from logweave.functions.time import epoch_micros, floor_ms_between, window_start

__all__ = [
    "last_header",
    "is_int64_text",
    "int64_or_null",
    "is_json_object",
    "json_field_text",
    "json_field_present",
    "json_field_is_null",
    "is_delete_payload",
    "parse_payload",
    "murmur2",
    "kafka_partition",
    "full_match",
    "route_topic",
    "first_matching_rule",
    "epoch_micros",
    "floor_ms_between",
    "window_start",
]
