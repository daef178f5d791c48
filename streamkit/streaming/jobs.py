"""Stream jobs for the command line: take up what has arrived since the last run, then stop.

Each takes an input folder, an output folder and a checkpoint folder; the next
run with the same folders goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from streamkit.sources.declared import SENSOR_FILES
from streamkit.sources.tables import LIMITS_SCHEMA, LINES_SCHEMA, MESSAGES_SCHEMA, READINGS_SCHEMA
from streamkit.streaming import event_time, folds
from streamkit.streaming.documents import run_documents
from streamkit.streaming.landing import run_declared_table, run_ingest_files, run_landing_lines
from streamkit.streaming.live_limits import run_live_limits
from streamkit.streaming.silences import run_silences
from streamkit.streaming.topic_ingest import run_topic_ingest
from streamkit.streaming.words import run_word_counts

#: Change of temperature from one reading to the next that raises an alert.
JUMP = 10.0
#: Seconds without a fall that raise one.
RISING_SECONDS = 10
#: Seconds behind the highest event time at which a reading is late.
DELAY = 2
#: Seconds without a reading after which a sensor counts as silent.
SILENT_SECONDS = 10
FRAME_SECONDS, ROWS_BEFORE = 2, 2

COMPLETENESS = event_time.window_completeness(size=15, delay=DELAY, lateness=60)
ALERTS = event_time.event_time_alerts(DELAY, JUMP, RISING_SECONDS)
FRAMES = event_time.over_windows(DELAY, FRAME_SECONDS, ROWS_BEFORE)


def copy_landed_lines(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Every line of newly landed text files, with file name and line number."""
    run_landing_lines(spark, input_dir, output_dir, checkpoint)


def read_declared_files(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Rows of newly landed sensor files with their event time, as declared in ``SENSOR_FILES``."""
    run_declared_table(spark, SENSOR_FILES, input_dir, output_dir, checkpoint)


def ingest_landed_files(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Newly landed CSV files as typed ``readings``, and their invalid lines in ``quarantine``."""
    run_ingest_files(spark, input_dir, f"{output_dir}/readings", f"{output_dir}/quarantine", checkpoint)


def ingest_topic_records(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Delivered topic records, each once, typed in ``records``; invalid ones also in ``quarantine``."""
    stream = spark.readStream.schema(MESSAGES_SCHEMA).parquet(input_dir)
    run_topic_ingest(spark, stream, f"{output_dir}/records", checkpoint, f"{output_dir}/quarantine")


def _fold_readings(spark: SparkSession, fold: folds.Fold, input_dir: str, output_dir: str, checkpoint: str) -> None:
    stream = spark.readStream.schema(READINGS_SCHEMA).parquet(input_dir).where("temperature IS NOT NULL")
    folds.run_fold(stream, fold, f"{output_dir}/rows", f"{output_dir}/state", checkpoint)


def count_readings(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """For each reading with a temperature, how many its sensor has sent so far."""
    _fold_readings(spark, folds.running_count(), input_dir, output_dir, checkpoint)


def track_highest(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """For each reading, the highest temperature of its sensor so far."""
    _fold_readings(spark, folds.rolling_max(), input_dir, output_dir, checkpoint)


def watch_jumps(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Readings that differ from their sensor's previous one by ``JUMP`` degrees or more."""
    _fold_readings(spark, folds.jump_alerts(JUMP), input_dir, output_dir, checkpoint)


def _run_event_time(spark: SparkSession, job: event_time.Job, input_dir: str, output_dir: str, checkpoint: str,
                    condition: str = "temperature IS NOT NULL") -> None:
    stream = spark.readStream.schema(READINGS_SCHEMA).parquet(input_dir).where(condition)
    event_time.run_job(stream, job, output_dir, checkpoint)


def count_windows_by_lateness(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Per sensor and 15 s window, readings on time, late and dropped; dropped ones also go to ``late``."""
    _run_event_time(spark, COMPLETENESS, input_dir, output_dir, checkpoint)


def watch_event_time(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Jump and rising alerts in event-time order in ``alerts``; readings that came too late in ``late``."""
    _run_event_time(spark, ALERTS, input_dir, output_dir, checkpoint)


def average_recent(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Count and mean over each reading's last 2 s, last 3 rows and all rows of its sensor, in ``frames``."""
    _run_event_time(spark, FRAMES, input_dir, output_dir, checkpoint, "true")


def index_sensors(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """A search document per sensor, with its reading count and mean temperature; redeliveries don't count."""
    run_documents(spark.readStream.schema(READINGS_SCHEMA).parquet(input_dir), output_dir, checkpoint)


def count_words(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """For every word occurrence in landed lines, how often the word has occurred so far."""
    run_word_counts(spark.readStream.schema(LINES_SCHEMA).parquet(input_dir), output_dir, checkpoint)


def watch_silences(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Sensors that sent nothing for ``SILENT_SECONDS`` in ``silences``, and again when they are back."""
    run_silences(spark.readStream.schema(READINGS_SCHEMA).parquet(input_dir), SILENT_SECONDS, output_dir, checkpoint)


def watch_live_limits(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str) -> None:
    """Jumps in ``readings`` by at least the limit in force, which ``limits`` changes, in ``alerts``."""
    read = lambda schema, name: spark.readStream.schema(schema).parquet(f"{input_dir}/{name}")
    run_live_limits(read(READINGS_SCHEMA, "readings"), read(LIMITS_SCHEMA, "limits"), output_dir, checkpoint)


JOBS = {f.__name__: f for f in (copy_landed_lines, read_declared_files, ingest_landed_files, ingest_topic_records, count_readings,
                                track_highest, watch_jumps, count_windows_by_lateness, watch_event_time,
                                average_recent, index_sensors, count_words, watch_silences, watch_live_limits)}
