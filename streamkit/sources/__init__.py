"""Sources: typed tables, landed CSV lines, topic records and text."""

from streamkit.sources.tables import (
    read_messages,
    read_readings,
    read_sensor_lines,
    read_sensor_temp,
    read_table,
    read_word_lines,
)

__all__ = [
    "read_messages",
    "read_readings",
    "read_sensor_lines",
    "read_sensor_temp",
    "read_table",
    "read_word_lines",
]
