"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python per row.
"""

from changeyard.functions.json import (
    decode_image,
    json_extract_field,
    row_image_to_json,
)
from changeyard.functions.keys import concat_skip_nulls, derive_position_code
from changeyard.functions.names import normalize_operation, split_qualified_name
from changeyard.functions.time import (
    epoch_millis_to_ntz,
    format_epoch_millis,
    format_epoch_shifted,
)

__all__ = [
    "concat_skip_nulls",
    "decode_image",
    "derive_position_code",
    "epoch_millis_to_ntz",
    "format_epoch_millis",
    "format_epoch_shifted",
    "json_extract_field",
    "normalize_operation",
    "row_image_to_json",
    "split_qualified_name",
]
