"""The lake's jobs as commands, for a scheduler or a shell."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from thermocline.plans import (
    bronze,
    corrections,
    export,
    gold,
    incremental,
    maintenance,
    silver,
)
from thermocline.plans.publishing import layer_path, publish_layers
from thermocline.plans.refresh import refresh
from thermocline.session import build_session, get_tuned_session, create_local_df
from thermocline.sources.csv_files import write_csv
from thermocline.sources.files import require_location, stored_bytes
from thermocline.sources.lake import Lake
from thermocline.streaming.landing import read_landing_stream
from thermocline.streaming.layers import RefreshStream
from thermocline.synthetic import feed

Options = argparse.Namespace


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command and print its report. Bad options are refused before Spark starts."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(f"thermocline {options.command}")
    subject = _open_lake(spark, options) if "lake" in options else spark
    print(options.run(subject, options))


def _open_lake(spark: SparkSession, options: Options) -> Lake:
    size = stored_bytes(spark, require_location(options.lake, "lake"))
    return Lake(get_tuned_session(spark, size), options.lake, options.format)


def _generate(spark: SparkSession, options: Options) -> str:
    """Write a dirty CSV feed for testing."""
    rows = feed.generate(spark, options.machines, options.readings, options.seed)
    return f"generated {write_csv(rows, options.to)} rows"


def _query(spark: SparkSession, options: Options) -> str:
    """Run a ready-made query on a dataset folder and write its result as Parquet."""
    options.name(spark, options.data).write.parquet(options.to)
    return f"wrote {spark.read.parquet(options.to).count()} rows"


def _refresh(lake: Lake, options: Options) -> str:
    """Take a CSV delivery through bronze, silver and gold."""
    steps = refresh(
        lake,
        options.delivery,
        run_id=options.run_id,
        source=options.source,
        multiline=options.multiline,
        incremental=options.incremental,
    )
    return "\n".join(
        f"{step.layer}: {step.outcome}, {step.rows_written or 0} rows written"
        for step in steps
    )


def _ingest(lake: Lake, options: Options) -> str:
    """Append a CSV delivery to bronze."""
    appended = bronze.ingest(
        lake,
        options.delivery,
        source=options.source,
        multiline=options.multiline,
        delivery_id=options.run_id,
    )
    return f"bronze: {appended} rows appended"


def _clean(lake: Lake, options: Options) -> str:
    """Rebuild silver from bronze."""
    return f"silver: {silver.rebuild_silver(lake)} readings"


def _aggregate(lake: Lake, options: Options) -> str:
    """Rebuild gold from silver."""
    return f"gold: {gold.rebuild_gold(lake)} machine-hours"


def _merge(lake: Lake, options: Options) -> str:
    """Apply recently ingested rows to silver and gold without a rebuild."""
    counts = incremental.merge_since(lake, options.since)
    return f"silver: {counts.inserted} inserted, {counts.updated} updated, {counts.deleted} deleted"


def _backfill(lake: Lake, options: Options) -> str:
    """Rebuild some days of gold from bronze."""
    return f"gold: {gold.backfill_gold(lake, options.first, options.last)} machine-hours rewritten"


def _watch(lake: Lake, options: Options) -> str:
    """Take the files of a landing folder through all layers as they arrive."""
    landed = read_landing_stream(lake.spark, options.landing)
    RefreshStream(lake).start(landed, options.every).awaitTermination()
    return "caught up"


def _compact(lake: Lake, options: Options) -> str:
    """Merge the small files of bronze."""
    return f"bronze: {len(maintenance.compact(lake.bronze))} days compacted"


def _archive(lake: Lake, options: Options) -> str:
    """Move old readings from silver to its archive."""
    return (
        f"silver: {maintenance.archive_before(lake, options.before)} readings archived"
    )


def _export(lake: Lake, options: Options) -> str:
    """Write silver as CSV in the raw layout."""
    return f"exported {export.export_readings(lake.silver.read(), options.to)} rows"


def _publish(lake: Lake, options: Options) -> str:
    """Offer the current rows of each layer to other tools, at a path that stays the same."""
    publish_layers(lake)
    return "\n".join(layer_path(lake, layer) for layer in lake.layers)


def _migrate(lake: Lake, options: Options) -> str:
    """Copy the layers to a new lake in another format."""
    counts = maintenance.migrate(lake, Lake(lake.spark, options.to, options.to_format))
    return "\n".join(f"{name}: {count} rows copied" for name, count in counts.items())


def _withdraw(lake: Lake, options: Options) -> str:
    """Take a loaded file out of all layers, as if it had never come."""
    file = [(options.ingested_at, options.source)]
    named = create_local_df(
        lake.spark, file, "ingested_at timestamp, source_file string"
    )
    return f"bronze: {corrections.roll_back_files(lake, named).count()} rows withdrawn"


def _repair(lake: Lake, options: Options) -> str:
    """Move readings from misspelt ids to the machines of a Parquet register."""
    repairs = corrections.repair_machine_ids(
        lake, lake.spark.read.parquet(options.machines)
    )
    return f"silver: {repairs.count()} readings repaired so far"


def _counts(lake: Lake, options: Options) -> str:
    """Count the rows stored in each layer."""
    return "\n".join(
        f"{layer}: {count} rows" for layer, count in lake.layer_counts().collect()
    )


def _unused(lake: Lake, options: Options) -> str:
    """List the folders of all tables that hold replaced data."""
    return "\n".join(lake.unused_folders())


def _location(text: str) -> str:
    try:
        return require_location(text, "given")
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _ready_made(text: str) -> Callable[[SparkSession, str], DataFrame]:
    area, _, name = text.partition(".")
    try:
        return getattr(import_module(f"{__package__}.{area}.queries"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"There is no query named {text}") from error


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermocline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable[..., str], *locations: str) -> argparse.ArgumentParser:
        summary = run.__doc__
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        added.set_defaults(run=run)
        for name in locations:
            added.add_argument(name, type=_location, required=True, metavar="LOCATION")
        if "--lake" in locations:
            added.add_argument(
                "--format", default="parquet", help="of new tables, such as orc"
            )
        return added

    generate = command(_generate, "--to")
    generate.add_argument("--machines", type=int, default=10)
    generate.add_argument("--readings", type=int, default=500, help="per machine")
    generate.add_argument("--seed", type=int, default=0)

    query = command(_query, "--data", "--to")
    query.add_argument(
        "name", type=_ready_made, help="such as analytics.reporting_gaps"
    )

    chain, ingest = (
        command(run, "--lake", "--delivery") for run in (_refresh, _ingest)
    )
    chain.add_argument(
        "--incremental", action="store_true", help="merge instead of rebuilding"
    )
    for load in (chain, ingest):
        load.add_argument(
            "--run-id", help="repeat it to resume a run instead of loading twice"
        )
        load.add_argument(
            "--source", default=bronze.DEFAULT_SOURCE, help="label for source_file"
        )
        load.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )

    for run in (_clean, _aggregate, _compact, _counts, _unused, _publish):
        command(run, "--lake")
    command(_export, "--lake", "--to")
    command(_merge, "--lake").add_argument("--since", type=_moment, required=True)
    command(_archive, "--lake").add_argument("--before", type=_moment, required=True)
    command(_migrate, "--lake", "--to").add_argument("--to-format", required=True)
    command(_repair, "--lake", "--machines")

    withdraw = command(_withdraw, "--lake")
    withdraw.add_argument("--source", required=True, help="the file's source_file")
    withdraw.add_argument("--ingested-at", type=_moment, required=True)

    backfill = command(_backfill, "--lake")
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    watch = command(_watch, "--lake", "--landing")
    watch.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser
