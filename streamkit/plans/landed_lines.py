"""Jobs over lines of landed headerless CSV files (``file_name``, ``line_no``, ``value``).

Valid lines follow the line rule of :mod:`streamkit.operators.parse`.  Lines
of a file landed twice under two names count under both names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.numbers import java_double_string
from streamkit.functions.text import java_split, utf16_length
from streamkit.operators.parse import valid_readings, with_parsed
from streamkit.operators.routing import labelled_union
from streamkit.sources.tables import read_sensor_lines


def ingest_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line typed by the line rule: valid readings, or a quarantine reason."""
    lines = read_sensor_lines(spark, data_dir)
    return with_parsed(lines).select("file_name", "line_no", "ok", "id", "ts", "temperature", "reason")


#: DuckDB form of the line rule over ``sensor_lines``: fields f1, f2, f3 and ``ok``.
LINE_RULE_CTE = r"""
WITH split AS (
  SELECT *, string_split(rtrim(value, ','), ',') AS parts, regexp_replace(value, ',+$', '') = '' AS no_fields
  FROM {source}),
fields AS (
  SELECT *, CASE WHEN no_fields OR len(parts) < 3 THEN NULL ELSE parts[1] END AS f1,
         CASE WHEN no_fields OR len(parts) < 3 THEN NULL ELSE parts[2] END AS f2,
         CASE WHEN no_fields OR len(parts) < 3 THEN NULL
              ELSE regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f3
  FROM split),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS t_ts,
         CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f3 AS DOUBLE) END AS t_temp
  FROM fields),
parsed AS (
  SELECT *, (t_ts IS NOT NULL AND t_temp IS NOT NULL AND isfinite(t_temp)) AS ok FROM typed)
"""

INGEST_LINES_SQL = LINE_RULE_CTE.format(source="sensor_lines") + """
SELECT file_name, line_no, ok, CASE WHEN ok THEN f1 END AS id, CASE WHEN ok THEN t_ts END AS ts,
       CASE WHEN ok THEN t_temp END AS temperature, CASE WHEN NOT ok THEN 'invalid' END AS reason
FROM parsed
"""


def file_filter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and temperature of every valid ``sensor_1`` line (repeats kept), for a headerless CSV export."""
    v = valid_readings(read_sensor_lines(spark, data_dir))
    return v.filter(F.col("id") == F.lit("sensor_1")).select("id", "temperature")


SENSOR_1_LINES_SQL = LINE_RULE_CTE.format(source="sensor_lines") + """
SELECT f1 AS id, t_temp AS temperature FROM parsed WHERE ok AND f1 = 'sensor_1'
"""


def file_group_count_avg_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: number of valid lines and their mean temperature, as a snapshot for CSV export."""
    v = valid_readings(read_sensor_lines(spark, data_dir))
    return v.groupBy("id").agg(F.count(F.lit(1)).alias("ts_cnt"), F.avg("temperature").alias("temp_avg"))


LINES_COUNT_AVG_BY_ID_SQL = LINE_RULE_CTE.format(source="sensor_lines") + """
SELECT f1 AS id, count(*) AS ts_cnt, avg(t_temp) AS temp_avg FROM parsed WHERE ok GROUP BY f1
"""


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file its lines, its valid lines, and the file that it repeats, if any.

    Files are equal if they hold the same values under the same line numbers.  They are compared by
    the sums of their lines' SHA-256 digests, so no file has to fit into one task.  Of equal files
    the one with the shortest name, then the lowest, is the original.
    """
    lines = with_parsed(read_sensor_lines(spark, data_dir))
    digest = F.sha2(F.concat_ws(":", F.col("line_no"), F.col("value")), 256)
    parts = [F.sum(F.conv(F.substring("digest", 16 * i + 1, 16), 16, 10).cast("decimal(20,0)")).alias(f"d{i}") for i in range(4)]
    files = lines.select("file_name", "ok", digest.alias("digest")).groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if("ok").alias("valid"), *parts)
    content = ["lines", *(f"d{i}" for i in range(4))]
    originals = files.groupBy(*content).agg(F.min(F.struct(F.length("file_name"), "file_name")).alias("first"), F.count("*").alias("n"))
    original = F.nullif(F.col("first.file_name"), F.col("file_name"))
    return files.join(originals.where("n > 1").drop("n"), content, "left").select("file_name", "lines", "valid", original.alias("copy_of"))


FILE_AUDIT_SQL = LINE_RULE_CTE.format(source="sensor_lines") + """
, files AS (SELECT file_name, count(*) AS lines, count(*) FILTER (ok) AS valid,
                   list({'n': line_no, 'v': value} ORDER BY line_no, value) AS content
            FROM parsed GROUP BY file_name),
named AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY length(file_name), file_name) AS original FROM files)
SELECT file_name, lines, valid, nullif(original, file_name) AS copy_of FROM named
"""


def sensor_record_text(id_col: str = "id", ts_col: str = "ts", temp_col: str = "temperature"):
    """``SensorReading{id='..', timestamp=.., temperature=..}``, the record's text form."""
    return F.concat(F.lit("SensorReading{id='"), F.col(id_col), F.lit("', timestamp="),
                    F.col(ts_col).cast("string"), F.lit(", temperature="), java_double_string(temp_col),
                    F.lit("}"))


def relay_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid landed line as the reading's record text, ready to publish to a topic."""
    v = valid_readings(read_sensor_lines(spark, data_dir))
    return v.select("file_name", "line_no", sensor_record_text().alias("value"))


def basic_transforms_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three results in one labelled output: line lengths, comma fields, and lines starting with sensor_1."""
    lines = read_sensor_lines(spark, data_dir)
    length = lines.select("file_name", "line_no", F.lit(0).alias("pos"),
                          utf16_length("value").cast("string").alias("value"))
    fields = lines.select("file_name", "line_no", F.posexplode(java_split("value", ",")).alias("pos", "value"))
    prefix = (lines.filter(F.col("value").startswith("sensor_1"))
              .select("file_name", "line_no", F.lit(0).alias("pos"), "value"))
    out = labelled_union({"length": length, "fields": fields, "prefix": prefix})
    return out.select("label", "file_name", "line_no", F.col("pos").cast("int").alias("pos"), "value")
