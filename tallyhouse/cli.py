"""Finance planning and analysis jobs on Spark.

SOURCE is a folder of input tables, WAREHOUSE the folder of a published warehouse, and TARGET
the folder that a job publishes to. All may be on any file system that Spark can reach.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.commentary.drafting import generate_commentary
from tallyhouse.commentary.model_calls import WriterConfigurationError
from tallyhouse.commentary.release import release_commentary
from tallyhouse.commentary.reports import writer_evaluation
from tallyhouse.commentary.writers import (
    Writer,
    create_chat_writer,
    get_configured_writer,
)
from tallyhouse.operators.master_data import MasterData
from tallyhouse.operators.priorities import MAX_PRIORITY_ISSUES
from tallyhouse.plans import customer_updates, exports, rolling_forecast, warehouse
from tallyhouse.plans.evidence_package import write_evidence_package
from tallyhouse.plans.executive_commentary import comment_on_latest_month
from tallyhouse.plans.ingest import ingest_lines
from tallyhouse.plans.insight_pack import write_insight_pack
from tallyhouse.plans.late_postings import refresh_totals
from tallyhouse.session import build_session
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources import schemas
from tallyhouse.sources.deliveries import read_lines
from tallyhouse.sources.extracts import ExtractError, Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotError, SnapshotStore
from tallyhouse.streaming.commentary_screen import CommentaryScreeningJob
from tallyhouse.streaming.live_customers import CustomerProfitabilityJob
from tallyhouse.streaming.live_pnl import MonthlyPnlJob
from tallyhouse.streaming.opex_alerts import OpexAlertsJob

Command = Callable[[SparkSession, Namespace], Snapshot]

_ARGUMENTS = {
    "extract": {"choices": list(schemas.EXTRACT_SCHEMAS)},
    "file_id": {
        "type": int,
        "help": "a number for the file; a later file has a greater one",
    },
    "job": {"choices": ["pnl", "customers", "opex-alerts", "commentary"]},
    "--settings": {
        "type": lambda path: Settings.from_json(Path(path).read_text(encoding="utf-8")),
        "default": DEFAULTS,
        "help": "JSON file that overrides the calendar, thresholds or scenarios",
    },
    "--lenient": {"action": "store_true", "help": "publish even if controls fail"},
    "--source": {
        "help": "the extracts to measure controls against; default: those of the build"
    },
    "--stored-controls": {
        "action": "store_true",
        "help": "believe the build's control results",
    },
    "--issue-limit": {"type": int, "default": MAX_PRIORITY_ISSUES},
    "--recorded-before": {
        "type": datetime.fromisoformat,
        "help": "in UTC; default: everything",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up"
    },
    "--model": {
        "nargs": 2,
        "metavar": ("URL", "NAME"),
        "help": "chat-completions endpoint and model; default: the setting spark.tallyhouse.writer",
    },
    "--key-variable": {
        "help": "environment variable with the model's access key on executors"
    },
}
_CONTROL_OPTIONS = ("--source", "--stored-controls")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print what it published. Bad input or failed controls give status 1."""
    parser = ArgumentParser(
        prog="tallyhouse",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    args = parser.parse_args(argv)

    try:
        snapshot = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ExtractError,
        SnapshotError,
        WriterConfigurationError,
        warehouse.ControlsFailed,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"version {snapshot.version} of {snapshot.store.folder.root}")
    for name in sorted(snapshot.documents):
        print(f"  {name}: {snapshot.document_path(name)}")
    for name in sorted(snapshot.tables):
        paths = snapshot.paths(name)
        print(f"  {name}: {paths[0] if len(paths) == 1 else f'{len(paths)} folders'}")
    return 0


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _resolve_writer(spark: SparkSession, args: Namespace) -> Writer:
    return (
        create_chat_writer(*args.model, args.key_variable)
        if args.model
        else get_configured_writer(spark)
    )


@_register_command("build", "source", "warehouse", "--settings", "--lenient")
def _build(spark: SparkSession, args: Namespace) -> Snapshot:
    """Rebuild dimensions, facts, marts and controls, and publish them as one snapshot."""
    strict = not args.lenient
    built_warehouse = warehouse.build_warehouse(
        spark, args.source, args.warehouse, args.settings, strict
    )
    return built_warehouse.snapshot


@_register_command("validate", "source", "warehouse", "target")
def _validate(spark: SparkSession, args: Namespace) -> Snapshot:
    """Run all controls on the stored warehouse, write the report, and fail if any fails."""
    stored_warehouse = warehouse.open_warehouse(spark, args.warehouse, args.source)
    report = warehouse.write_validation_report(stored_warehouse, args.target)
    warehouse.require_passing(stored_warehouse.controls)
    return report


@_register_command("audit", "warehouse", "target", "--source")
def _audit(spark: SparkSession, args: Namespace) -> Snapshot:
    """Run all controls on the stored tables only, write the report, and fail if any fails."""
    transaction = SnapshotStore(spark, args.target).rebuild()
    control_results = warehouse.audit_warehouse(spark, args.warehouse, args.source)
    transaction.write(
        "controls", control_results.orderBy("control_layer", "check_name"), "csv"
    )
    report = transaction.publish()
    warehouse.require_passing(control_results)
    return report


@_register_command("export-analyses", "warehouse", "target")
def _export_analyses(spark: SparkSession, args: Namespace) -> Snapshot:
    """Write the fourteen standard analyses as ordered CSV."""
    return exports.export_analyses(
        warehouse.open_warehouse(spark, args.warehouse), args.target
    )


@_register_command("export-marts", "warehouse", "target")
def _export_marts(spark: SparkSession, args: Namespace) -> Snapshot:
    """Write the ten executive marts as ordered CSV and Parquet."""
    return exports.export_marts(
        warehouse.open_warehouse(spark, args.warehouse), args.target
    )


@_register_command("insight-pack", "warehouse", "target")
def _export_insight_pack(spark: SparkSession, args: Namespace) -> Snapshot:
    """Write the management pack as Markdown."""
    return write_insight_pack(
        warehouse.open_warehouse(spark, args.warehouse), args.target
    )


@_register_command(
    "evidence", "warehouse", "target", *_CONTROL_OPTIONS, "--issue-limit"
)
def _export_evidence(spark: SparkSession, args: Namespace) -> Snapshot:
    """Write the latest month's evidence package as JSON."""
    stored_warehouse = warehouse.open_warehouse(
        spark, args.warehouse, args.source, args.stored_controls
    )
    return write_evidence_package(stored_warehouse, args.target, args.issue_limit)


@_register_command(
    "comment", "warehouse", "target", *_CONTROL_OPTIONS, "--model", "--key-variable"
)
def _publish_monthly_commentary(spark: SparkSession, args: Namespace) -> Snapshot:
    """Draft, validate and release commentary on the latest month, if the warehouse is trusted."""
    stored_warehouse = warehouse.open_warehouse(
        spark, args.warehouse, args.source, args.stored_controls
    )
    return comment_on_latest_month(
        stored_warehouse, _resolve_writer(spark, args), args.target
    )


@_register_command("draft", "source", "target", "--model", "--key-variable")
def _draft_commentary(spark: SparkSession, args: Namespace) -> Snapshot:
    """Draft commentary for every trusted review packet with issues."""
    transaction = SnapshotStore(spark, args.target).rebuild()
    packets = Extracts(spark, args.source)["review_packets"]
    transaction.write(
        "drafts", generate_commentary(packets, _resolve_writer(spark, args))
    )
    return transaction.publish()


@_register_command("release", "source", "target")
def _release_drafts(spark: SparkSession, args: Namespace) -> Snapshot:
    """Release the new commentary drafts that pass every check."""
    extracts = Extracts(spark, args.source)
    store = SnapshotStore(spark, args.target)
    return release_commentary(
        extracts["commentary_drafts"], extracts["review_packets"], store
    )


@_register_command("evaluate-writers", "source", "target")
def _evaluate_writers(spark: SparkSession, args: Namespace) -> Snapshot:
    """Compare commentary writers on their recorded replies."""
    transaction = SnapshotStore(spark, args.target).rebuild()
    transaction.write(
        "writers", writer_evaluation(spark, args.source).orderBy("writer"), "csv"
    )
    return transaction.publish()


@_register_command("ingest", "source", "target")
def _ingest(spark: SparkSession, args: Namespace) -> Snapshot:
    """Stage the new files in the table of delivered lines, and quarantine bad lines."""
    lines = Extracts(spark, args.source)["extract_lines"]
    return ingest_lines(lines, SnapshotStore(spark, args.target))


@_register_command("ingest-file", "extract", "file_id", "file", "target")
def _ingest_file(spark: SparkSession, args: Namespace) -> Snapshot:
    """Stage one delivered CSV file, and quarantine its bad lines."""
    lines = read_lines(spark, args.file, args.extract, args.file_id)
    return ingest_lines(lines, SnapshotStore(spark, args.target))


@_register_command(
    "refresh-totals", "source", "target", "--settings", "--recorded-before"
)
def _refresh_totals(spark: SparkSession, args: Namespace) -> Snapshot:
    """Add a batch of postings to the stored monthly totals, skipping those already processed."""
    master_data = MasterData(Extracts(spark, args.source), args.settings.calendar)
    return refresh_totals(
        master_data, SnapshotStore(spark, args.target), args.recorded_before
    )


@_register_command("merge-revisions", "source", "target")
def _merge_revisions(spark: SparkSession, args: Namespace) -> Snapshot:
    """Merge plan revisions into the stored plan, seeding it from the source on the first run."""
    extracts = Extracts(spark, args.source)
    store = SnapshotStore(spark, args.target)
    if not store.current().version:
        rolling_forecast.store_plan(extracts["epm_plan"], store)
    return rolling_forecast.merge_revisions(extracts["plan_revisions"], store)


@_register_command("merge-customers", "source", "target")
def _merge_customers(spark: SparkSession, args: Namespace) -> Snapshot:
    """Upsert incoming customers into the dimension, seeding it from the source on the first run."""
    extracts = Extracts(spark, args.source)
    store = SnapshotStore(spark, args.target)
    if not store.current().version:
        customer_updates.store_customers(extracts["crm_customers"], store)
    return customer_updates.upsert_customers(extracts["extract_lines"], store)


@_register_command(
    "stream", "job", "source", "landing", "target", "--settings", "--every"
)
def _stream(spark: SparkSession, args: Namespace) -> Snapshot:
    """Run a streaming job on the files arriving in LANDING; static tables come from the source."""
    extracts = Extracts(spark, args.source)
    paths = (args.landing, args.target)
    master_data = MasterData(extracts, args.settings.calendar)
    match args.job:
        case "pnl":
            job = MonthlyPnlJob(master_data, *paths)
        case "customers":
            job = CustomerProfitabilityJob(master_data, *paths)
        case "opex-alerts":
            job = OpexAlertsJob(extracts["epm_plan"], *paths, args.settings.thresholds)
        case _:
            job = CommentaryScreeningJob(spark, *paths)
    job.start(args.every).awaitTermination()
    return job.store.current()


@_register_command("compact", "target")
def _compact(spark: SparkSession, args: Namespace) -> Snapshot:
    """Compact the folders created by appends into one per partition."""
    return SnapshotStore(spark, args.target).compact()


@_register_command("current", "target")
def _current(spark: SparkSession, args: Namespace) -> Snapshot:
    """Print the table and document paths of the current snapshot."""
    return SnapshotStore(spark, args.target).current()
