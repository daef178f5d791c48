"""Column-level functions: string, number and time helpers with JVM-exact semantics."""

from streamkit.functions.numbers import java_double_string
from streamkit.functions.text import java_hash_code, java_split, utf16_length
from streamkit.functions.timefn import epoch_seconds_to_timestamp, window_end_seconds

__all__ = [
    "java_double_string",
    "java_hash_code",
    "java_split",
    "utf16_length",
    "epoch_seconds_to_timestamp",
    "window_end_seconds",
]
