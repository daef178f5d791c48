"""File tables declared once and read as a table or as a stream.

A declaration names the typed columns of headerless CSV files, further columns computed
from them, and how far the watermark trails one of these.  It is plain data, so it can come from a file:

    {"columns": {"id": "string", "ts": "bigint", "temperature": "double"},
     "computed": {"rt": "timestamp_seconds(ts)"},
     "watermark": ["rt", "1 second"]}
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.operators.parse import DECIMAL_PATTERN, TRIM_PATTERN, TS_PATTERN
from streamkit.sources.lines import number_lines, split_lines, stream_lines

#: Names that the reader adds itself.
RESERVED = ("file_name", "split", "line_no", "value", "ok")


def _typed(text: Column, kind: str) -> Column:
    """A field as its type, null if it isn't one: digits for bigint, a finite decimal with spaces around for double."""
    if kind == "string":
        return text
    if kind == "bigint":
        return F.when(text.rlike(TS_PATTERN), text.try_cast("bigint"))
    number = F.regexp_replace(text, TRIM_PATTERN, "")
    value = F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


@dataclass(frozen=True)
class FileTable:
    columns: dict[str, str]
    computed: dict[str, str] = field(default_factory=dict)
    watermark: tuple[str, str] | None = None

    def check(self, spark: SparkSession) -> None:
        """Refuse a declaration that no file could satisfy, before anything is read."""
        names = [*self.columns, *self.computed]
        wrong = [c for c in names if c in RESERVED or names.count(c) > 1]
        if not self.columns or wrong:
            raise ValueError(f"a table needs columns, each with a name of its own: {wrong or 'none given'}")
        if unknown := {k for k in self.columns.values() if k not in ("string", "bigint", "double")}:
            raise ValueError(f"columns can be string, bigint or double, not {', '.join(sorted(unknown))}")
        empty = spark.createDataFrame([], ", ".join(f"`{n}` {k}" for n, k in self.columns.items()))
        try:
            schema = empty.select("*", *(F.expr(e).alias(n) for n, e in self.computed.items())).schema
        except (AnalysisException, ParseException) as e:
            raise ValueError(f"a computed column can't be made from the declared ones: {e}") from e
        if self.watermark:
            column, delay = self.watermark
            if column not in names or not isinstance(schema[column].dataType, T.TimestampType):
                raise ValueError(f"the watermark needs a declared timestamp column, not {column!r}")
            try:
                bad = spark.sql(f"SELECT INTERVAL '{delay}' < INTERVAL '0' SECOND").first()[0]
            except (AnalysisException, ParseException) as e:
                raise ValueError(f"{delay!r} is no delay") from e
            if bad:
                raise ValueError(f"a watermark can't run ahead: {delay!r}")

    def typed(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the table's columns, and ``ok`` where all of them could be read.

        Fields beyond the declared ones are ignored, and so are empty ones at the end.
        """
        fields = F.split(F.rtrim("value", F.lit(",")), ",", -1)
        row = F.struct(*(_typed(F.get(fields, F.lit(i)), k).alias(n) for i, (n, k) in enumerate(self.columns.items())))
        ok = F.lit(True)
        for name in self.columns:
            ok = ok & F.col(name).isNotNull()
        out = lines.select("*", F.inline(F.array(row))).withColumn("ok", ok)
        out = out.withColumns({n: F.when(F.col("ok"), F.expr(e)) for n, e in self.computed.items()})
        return out.withWatermark(*self.watermark) if self.watermark else out

    def rows(self, lines: DataFrame) -> DataFrame:
        """The table's rows with file and number, from all typed lines of whole files."""
        return number_lines(lines).where("ok").select("file_name", "line_no", *self.columns, *self.computed)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """All rows of the files below ``folder``; lines that don't fit the declaration are left out."""
        self.check(spark)
        return self.rows(self.typed(split_lines(spark.read, folder)))

    def stream(self, spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
        """Typed lines of files as they land, under the declared watermark.

        Rows that don't fit have ``ok`` false.  :meth:`rows` numbers and filters a micro-batch.
        """
        self.check(spark)
        return self.typed(stream_lines(spark, folder, max_files_per_trigger))


#: Sensor files; times beyond the years 1 to 9999 have no timestamp.
SENSOR_FILES = FileTable(
    {"id": "string", "ts": "bigint", "temperature": "double"},
    {"rt": "CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN timestamp_seconds(ts) END"},
    ("rt", "1 second"))
