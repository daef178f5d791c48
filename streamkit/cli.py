"""Run a job from the command line: read the tables of one folder, deliver the result.

    python -m streamkit.cli JOB --input DATA_DIR --output OUT_DIR [--format parquet|csv|json]
                            [--master local[8]] [--conf key=value ...]

``JOB`` is one of the names listed by ``python -m streamkit.cli --list``.  CSV
output is headerless, as the export jobs want it; ``--partition-by`` splits the
output into one folder per value (for example the label of a labelled job).

``--to`` sends the result to another system instead: ``topic`` (``--brokers`` and
``--topic``, or JSON files in ``--output``), ``hash`` and ``search`` (``--client
module:factory`` names what builds a client on each executor) or ``table`` (``--url``,
``--table`` and ``--key``, rows updated by key).  Stream jobs also take ``--checkpoint``;
each run takes up what has arrived since the last one.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamkit.plans import (
    count_windows,
    event_time,
    feeds,
    landed_lines,
    over_windows,
    proc_time,
    projections,
    running,
    sink_jobs,
    topic,
    words,
)
from streamkit.sinks.jdbc import upsert_jdbc
from streamkit.sinks.kv import write_hash
from streamkit.sinks.search import send_bulk
from streamkit.sinks.topic import publish, publish_files
from streamkit.streaming.jobs import JOBS as STREAM_JOBS


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch job by name."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (event_time, over_windows, proc_time, count_windows, running, landed_lines, topic,
                   projections, sink_jobs, words, feeds):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    out[name] = fn
    return dict(sorted(out.items()))


def _named(path: str) -> Callable[[], object]:
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def deliver(df: DataFrame, args: argparse.Namespace) -> None:
    """Write the result as files or send it to the system that ``--to`` names."""
    if args.to == "topic" and args.brokers:
        publish(df, args.brokers, args.topic, key=args.key)
    elif args.to == "topic":
        publish_files(df, args.output, key=args.key)
    elif args.to == "hash":
        write_hash(df, _named(args.client))
    elif args.to == "search":
        send_bulk(df, _named(args.client), [c for c in df.columns if c != "seq"], args.key)
    elif args.to == "table":
        upsert_jdbc(df, args.url, args.table, [args.key], dict(kv.partition("=")[::2] for kv in args.property))
    else:
        writer = df.write.mode(args.mode)
        if args.partition_by:
            writer = writer.partitionBy(args.partition_by)
        if args.format == "csv":
            writer.option("header", "false").csv(args.output)
        else:
            writer.format(args.format).save(args.output)


#: What each target needs besides the input.
NEEDS = {"files": ["output"], "hash": ["client"], "search": ["client"], "table": ["url", "table", "key"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", help="folder holding the tables")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--partition-by", default=None)
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--to", default="files", choices=["files", "topic", "hash", "search", "table"])
    for name in ("brokers", "topic", "client", "url", "table", "key", "checkpoint"):
        parser.add_argument(f"--{name}")
    parser.add_argument("--property", action="append", default=[], help="JDBC property key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list or not args.job:
        print("\n".join([*registry, *STREAM_JOBS]))
        return 0
    if args.job in STREAM_JOBS:
        needs = ["output", "checkpoint"]
    elif args.job not in registry:
        parser.error(f"unknown job {args.job!r}")
    elif args.to == "topic":
        needs = ["topic"] if args.brokers else ["output"]
    else:
        needs = NEEDS[args.to]
    missing = [f"--{n}" for n in ["input", *needs] if not getattr(args, n)]
    if missing:
        parser.error(f"{args.job} needs {', '.join(missing)}")

    from streamkit.session import get_session

    conf = dict(kv.partition("=")[::2] for kv in args.conf)
    spark = get_session(args.master, app_name=f"streamkit-{args.job}", conf=conf)
    if args.job in STREAM_JOBS:
        STREAM_JOBS[args.job](spark, args.input, args.output, args.checkpoint)
    else:
        deliver(registry[args.job](spark, args.input), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
