"""Column functions shared by the operators."""

from record_bridge.functions.json import decode_messages, is_blank, json_body, json_line, with_records
from record_bridge.functions.text import (
    ASCII_WHITE_SPACE,
    ascii_upper,
    code_normal_form,
    glob_to_like,
    key_matches,
    parse_int32,
    trim_ascii,
)

__all__ = [
    "ASCII_WHITE_SPACE",
    "ascii_upper",
    "code_normal_form",
    "decode_messages",
    "glob_to_like",
    "is_blank",
    "json_body",
    "json_line",
    "key_matches",
    "parse_int32",
    "with_records",
    "trim_ascii",
]
