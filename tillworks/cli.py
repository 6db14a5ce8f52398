"""Command-line interface to refresh an environment, run a job or stream, or compare two environments."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.audits.deliveries import compare_clean_tables
from tillworks.feeds import FEEDS, ITEMS, ORDERS, Feed
from tillworks.jobs import JOB_GROUPS, JOBS, STREAM_FINALIZERS, STREAMS
from tillworks.plans.branches import build_branch_report
from tillworks.plans.refresh import (
    TABLES,
    TASK_BY_TABLE,
    TASKS,
    refresh,
    build_refresh_report,
)
from tillworks.plans.silver import load_silver
from tillworks.session import start_session
from tillworks.sources.csv_files import read_lines
from tillworks.sources.warehouse import Warehouse, throwaway_warehouse
from tillworks.streaming.inputs import feed_stream, update_stream
from tillworks.streaming.runner import StreamRunner, compact_batches

STREAM_INPUTS = {
    "items": partial(feed_stream, feed=ITEMS),
    "item_updates": partial(update_stream, feed=ITEMS),
    "order_updates": partial(update_stream, feed=ORDERS),
}


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UsageError, FileNotFoundError) as error:
        parser.error(str(error))


def list_jobs(_: Namespace) -> None:
    for group, jobs in {**JOB_GROUPS, "streams": STREAMS.values()}.items():
        print(f"{group}:")
        for job in jobs:
            print(f"  {job.__name__:<28} {inspect.getdoc(job).splitlines()[0]}")


def run_refresh(options: Namespace) -> None:
    warehouse = _warehouse(options)
    branch_lines = options.branch_items and read_lines(
        warehouse.spark, options.branch_items
    )
    source_kwargs = {"file_names": dict(options.feed), "branch_lines": branch_lines}
    refresh(
        warehouse, options.landing, options.run_id, only=options.only, **source_kwargs
    )
    written_tables = [
        table for table, task in TASK_BY_TABLE.items() if task in options.only
    ]
    if written_tables:
        build_refresh_report(warehouse, written_tables).orderBy("table_name").show(
            len(TABLES), truncate=False
        )
    if options.branch_items and ITEMS.silver_table in written_tables:
        build_branch_report(warehouse, branch_lines).orderBy(
            "unreadable_quantities", ascending=False
        ).show(truncate=False)


def run_job(options: Namespace) -> None:
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    date_params = [
        name
        for name, parameter in parameters.items()
        if isinstance(parameter.default, date)
    ]
    if options.date and not date_params:
        raise UsageError(f"{options.job} takes no date")
    if options.namespace and "warehouse" not in parameters:
        raise UsageError(
            f"{options.job} stores no tables; use --output to keep its result"
        )
    if options.location and not options.namespace:
        raise UsageError("--location needs --namespace")

    spark = _create_session(options)
    job_kwargs = dict.fromkeys(date_params, options.date) if options.date else {}
    with ExitStack() as stack:
        if options.namespace:
            job_kwargs["warehouse"] = _warehouse(options)
        elif "warehouse" in parameters:
            job_kwargs["warehouse"] = stack.enter_context(throwaway_warehouse(spark))
        _output_result(job(spark, options.data, **job_kwargs), options)


def run_comparison(options: Namespace) -> None:
    spark = _create_session(options)
    changes = compare_clean_tables(
        load_silver(spark, options.old), load_silver(spark, options.new)
    )
    _output_result(changes.orderBy(*changes.columns), options)


def run_stream(options: Namespace) -> None:
    stream = STREAMS[options.stream]
    inputs = [
        name for name in inspect.signature(stream).parameters if name in STREAM_INPUTS
    ]
    if len(inputs) != len(options.folders):
        raise UsageError(
            f"{options.stream} needs one folder for each of: {', '.join(inputs)}"
        )
    if options.end_of_input and stream not in STREAM_FINALIZERS:
        raise UsageError(
            f"{options.stream} holds nothing back, so it takes no --end-of-input"
        )

    warehouse = _warehouse(options)
    input_dirs = dict(zip(inputs, options.folders))
    runner = StreamRunner(
        warehouse, options.interval, options.state_partitions, options.lanes
    )
    stream(
        runner,
        *[
            STREAM_INPUTS[name](warehouse.spark, path)
            for name, path in input_dirs.items()
        ],
    )
    if options.end_of_input:
        finalizer = STREAM_FINALIZERS[stream]
        finalizer_dirs = [
            input_dirs[name]
            for name in inspect.signature(finalizer).parameters
            if name in input_dirs
        ]
        finalizer(warehouse, *map(warehouse.spark.read.parquet, finalizer_dirs))


def run_compaction(options: Namespace) -> None:
    compact_batches(_warehouse(options), options.table)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


def _create_session(options: Namespace) -> SparkSession:
    return start_session("tillworks", dict(options.conf))


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.namespace, options.location)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _feed_file(text: str) -> tuple[Feed, str]:
    name, file_name = _assignment(text)
    feeds = {feed.name: feed for feed in FEEDS}
    if name not in feeds:
        raise ArgumentTypeError(f"the feeds are {', '.join(feeds)}")
    return feeds[name], file_name


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillworks",
        description="Clean a shop's CSV feeds and summarize its sales on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs and streams").set_defaults(
        command=list_jobs
    )

    def add_spark_command(
        name: str, handler: Callable[[Namespace], None], description: str
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        add_arg = subparser.add_argument
        add_arg(
            "--conf",
            metavar="NAME=VALUE",
            type=_assignment,
            action="append",
            default=[],
            help="a Spark setting",
        )
        return add_arg

    add_arg = add_spark_command(
        "refresh",
        run_refresh,
        "rebuild an environment's twelve tables from landed CSV feeds",
    )
    add_arg(
        "--landing",
        metavar="DIR",
        required=True,
        help="holds each feed as <feed>.csv or as a folder <feed>",
    )
    add_arg(
        "--feed",
        metavar="FEED=FILE",
        type=_feed_file,
        action="append",
        default=[],
        help="a feed's other name",
    )
    add_arg(
        "--branch-items",
        metavar="DIR",
        help="further item files, each read by its own header",
    )
    add_arg("--run-id", help="names the run; give that of a stopped run to finish it")
    add_arg(
        "--only",
        metavar="TASK",
        nargs="+",
        choices=TASKS,
        default=TASKS,
        help="some of: %(choices)s",
    )
    _add_environment_args(add_arg, required=True)

    add_arg = add_spark_command("run", run_job, "run one batch job")
    add_arg("job", metavar="JOB", choices=JOBS, help="see the list command")
    add_arg(
        "--data",
        metavar="DIR",
        required=True,
        help="an export, a landing folder or an environment's location",
    )
    add_arg(
        "--date",
        type=date.fromisoformat,
        help="the as-of date or cutoff, for jobs that have one",
    )
    _add_environment_args(add_arg, required=False)
    _add_output_args(add_arg)

    add_arg = add_spark_command(
        "compare",
        run_comparison,
        "count how the clean tables of two data folders differ",
    )
    add_arg("old", metavar="OLD_DIR")
    add_arg("new", metavar="NEW_DIR")
    _add_output_args(add_arg)

    add_arg = add_spark_command("stream", run_stream, "run one stream")
    add_arg("stream", metavar="STREAM", choices=STREAMS, help="see the list command")
    add_arg(
        "folders",
        metavar="DIR",
        nargs="+",
        help="where items land as CSV files, or updates as Parquet files",
    )
    add_arg(
        "--interval",
        help="keep running, with a batch every '1 minute' or the like; by default stop when done",
    )
    add_arg(
        "--state-partitions",
        metavar="N",
        type=int,
        help="fixed at the stream's first start",
    )
    add_arg(
        "--lanes",
        metavar="N",
        type=int,
        default=StreamRunner.lanes,
        help="tasks per huge order; fixed likewise",
    )
    add_arg(
        "--end-of-input",
        action="store_true",
        help="nothing more will land, so decide what is still waiting",
    )
    _add_environment_args(add_arg, required=True)

    add_arg = add_spark_command(
        "compact", run_compaction, "merge the small files of a stopped stream's table"
    )
    add_arg("table", metavar="TABLE", help="a table with a batch_id column")
    _add_environment_args(add_arg, required=True)
    return parser


def _add_environment_args(add_arg: Callable, required: bool) -> None:
    add_arg(
        "--namespace",
        required=required,
        help="the environment to store tables in: schema or catalog.schema",
    )
    add_arg(
        "--location",
        metavar="DIR",
        help="the folder of its tables; by default the catalog chooses",
    )


def _add_output_args(add_arg: Callable) -> None:
    add_arg(
        "--output",
        metavar="DIR",
        help="write the whole result to this new folder, as Parquet",
    )
    add_arg(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="without --output, print this many rows",
    )
