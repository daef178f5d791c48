"""Word-count jobs over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkit.operators.words import heavy_hitters, running_word_count, word_count
from streamkit.sources.tables import read_word_lines

HEAVY_K = 1000


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word, splitting lines on single spaces."""
    return word_count(read_word_lines(spark, data_dir))


WORD_COUNTS_SQL = r"""
WITH t AS (
  SELECT CASE WHEN strpos(value, ' ') = 0 THEN [value]
              WHEN rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM word_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(words) AS word FROM t) GROUP BY word
"""


def stream_word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word occurrence, how often that word has occurred so far in file and line order."""
    return running_word_count(read_word_lines(spark, data_dir))


RUNNING_WORD_COUNTS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN strpos(value, ' ') = 0 THEN [value]
              WHEN rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM word_lines),
o AS (SELECT file_name, line_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos, unnest(words) AS word FROM t)
SELECT file_name, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM o
"""


def heavy_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words (above a 1/1000 share of all tokens) with estimated counts, in bounded memory."""
    return heavy_hitters(read_word_lines(spark, data_dir), HEAVY_K)
