"""streamkit: keyed sensor-stream analytics as Spark DataFrame operators.

The package turns raw sensor inputs (typed readings, CSV lines from landed
files or a message topic, free text) into keyed analytics: parsing and
routing, running aggregates, event- and processing-time windows, count
windows, OVER windows, watermarks and late-data handling, stateful alerts,
changelogs, user-defined functions and append or upsert sinks.

Every operator is a plain function ``DataFrame -> DataFrame`` that composes
with ``df.transform``.  Table forms are built from Spark's own expressions so
Catalyst plans them; Structured Streaming forms live in
:mod:`streamkit.streaming`.
"""

__version__ = "0.1.0"
