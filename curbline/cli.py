"""Command-line interface for the dispatch service, backfills, publishers and built-in jobs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.dispatch.backfill import BACKFILL_ROUND_SECONDS, backfill
from curbline.dispatch.live import LiveView
from curbline.dispatch.policy import DispatchPolicy
from curbline.functions.clock import ROUND_SECONDS
from curbline.operators.nearest import CANDIDATES
from curbline.plans import catalog
from curbline.session import build_session
from curbline.sources.tables import SCHEMAS
from curbline.sources.topics import CAB_TOPIC, RIDER_TOPIC, open_topics
from curbline.sources.trip_files import load_trip_files, publish_lines, read_trip_lines
from curbline.streaming.dispatch import (
    start_dispatch,
    start_live_dispatch,
    start_map_dispatch,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in catalog.jobs().items()
    }
    print(
        "".join(f"{name:28}{summary}\n" for name, summary in summaries.items()), end=""
    )


def run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on a data folder, and show or write its result."""
    job = catalog.jobs()[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} keeps no tables of its own; use --result")
    job_kwargs = {"output": options.output} if options.output else {}
    result = job(_create_session(options), options.data, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=40)


def dispatch(options: argparse.Namespace) -> None:
    """Assign the nearest available cab to each request on the rider topic, until stopped."""
    spark = _create_session(options)
    topics = open_topics(spark, options.topics, dict(options.kafka))
    streams = topics.subscribe(options.cab_topic), topics.subscribe(options.rider_topic)
    job_args = options.output, _policy(options)
    if options.clock == "processing":
        if options.calls:
            raise SystemExit("map calls need rounds of message time")
        job = start_live_dispatch(*streams, *job_args)
    elif options.calls:
        calls = spark.readStream.schema(SCHEMAS["map_calls"]).parquet(options.calls)
        job = start_map_dispatch(*streams, calls, *job_args, options.patience_rounds)
    else:
        job = start_dispatch(*streams, *job_args, options.patience_rounds)
    if options.finish:
        job.finish()
    else:
        with job:
            job.query.awaitTermination()


def run_backfill(options: argparse.Namespace) -> None:
    """Dispatch archived pings and requests against an initial pool."""
    spark = _create_session(options)
    backfill(
        _read_table(spark, options.pool, "cab_pool"),
        _read_table(spark, options.pings, "cab_pings"),
        _read_table(spark, options.requests, "ride_requests"),
        options.output,
        _policy(options),
    )


def look_up(options: argparse.Namespace) -> None:
    """Show the cabs nearest to a point, or a rider's reservation, from a dispatcher's folder."""
    view = LiveView(_create_session(options), options.state)
    if options.point:
        view.nearest_cabs(*options.point).show(truncate=False)
    else:
        view.reservation(options.rider, options.round).show(truncate=False)


def publish(options: argparse.Namespace) -> None:
    """Publish recorded trip lines as cab positions and ride requests."""
    spark = _create_session(options)
    if options.files:
        lines = read_trip_lines(spark, options.files)
    else:
        lines = _read_table(spark, options.lines, "trip_lines")
    topics = open_topics(spark, options.topics, dict(options.kafka), options.ledger)
    publish_lines(lines, topics, options.load, options.rider_share, options.seed)


def load_trips(options: argparse.Namespace) -> None:
    """Load 19-column CSV trip files into a typed table."""
    load_trip_files(
        _create_session(options), options.files, options.table, options.load
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _policy(options: argparse.Namespace) -> DispatchPolicy:
    return DispatchPolicy(
        options.round_seconds, options.candidates, options.max_ping_age, options.retries
    )


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _parse_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    conf_kwargs = {
        "type": _parse_conf,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **conf_kwargs)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        return command

    def add_topic_args(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--topics", required=True, help="kafka://host:port, or a folder"
        )
        command.add_argument(
            "--kafka", help="an option of the Kafka connector", **conf_kwargs
        )

    def add_dispatch_args(command: argparse.ArgumentParser, round_seconds: int) -> None:
        command.add_argument(
            "--output", required=True, help="folder of the state and results"
        )
        command.add_argument("--round-seconds", type=int, default=round_seconds)
        command.add_argument(
            "--candidates", type=int, default=CANDIDATES, help="per request"
        )
        command.add_argument(
            "--max-ping-age", type=int, help="seconds until a ping expires"
        )
        command.add_argument(
            "--retries", type=int, default=0, help="further rounds per request"
        )

    def add_load_arg(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--load", type=int, default=0, help="a number that names this load"
        )

    add_command("jobs", list_jobs)

    command = add_command("run", run_job)
    command.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument("--output", help="folder for the tables that the job keeps")
    command.add_argument(
        "--result", help="new folder for the result, in place of showing it"
    )

    command = add_command("dispatch", dispatch)
    add_topic_args(command)
    add_dispatch_args(command, ROUND_SECONDS)
    command.add_argument("--cab-topic", default=CAB_TOPIC)
    command.add_argument("--rider-topic", default=RIDER_TOPIC)
    command.add_argument(
        "--calls", help="folder into which map calls arrive as Parquet files"
    )
    command.add_argument(
        "--clock", choices=["message", "processing"], default="message"
    )
    command.add_argument(
        "--patience-rounds", type=int, help="how long a silent topic is awaited"
    )
    command.add_argument(
        "--finish", action="store_true", help="end with the input that is there"
    )

    command = add_command("lookup", look_up)
    command.add_argument(
        "--state", required=True, help="the dispatcher's output folder"
    )
    query_group = command.add_mutually_exclusive_group(required=True)
    query_group.add_argument("--point", type=float, nargs=2, metavar=("LAT", "LON"))
    query_group.add_argument("--rider")
    command.add_argument(
        "--round", type=int, help="of the reservation; by default the last"
    )

    command = add_command("backfill", run_backfill)
    for table in ("pool", "pings", "requests"):
        command.add_argument(
            f"--{table}", required=True, help=f"Parquet table of the {table}"
        )
    add_dispatch_args(command, BACKFILL_ROUND_SECONDS)

    command = add_command("publish", publish)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", help="a CSV trip file, folder or pattern")
    source_group.add_argument("--lines", help="Parquet table of the recorded lines")
    add_topic_args(command)
    add_load_arg(command)
    command.add_argument("--ledger", help="folder that records the loads sent to Kafka")
    command.add_argument("--rider-share", type=float, default=0.0, help="from 0 to 1")
    command.add_argument("--seed", type=int, default=0)

    command = add_command("load-trips", load_trips)
    command.add_argument("--files", required=True, help="a CSV file, folder or pattern")
    command.add_argument("--table", required=True, help="folder of the typed table")
    add_load_arg(command)
    return parser
