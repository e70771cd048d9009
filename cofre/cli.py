"""Command-line interface, with one schedulable subcommand per stage of the daily pipeline."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from cofre.jobs import Job, all_jobs
from cofre.plans.daily import refresh
from cofre.plans.ingestion.health import summarise_load_health
from cofre.plans.ingestion.loader import ingest
from cofre.plans.marts.build import publish_models, read_stored_models
from cofre.plans.marts.dictionary import publish_all
from cofre.plans.marts.staging import Staging
from cofre.plans.quality.data_tests import QualityReport, run_data_tests
from cofre.plans.reports.balances import (
    REPORT_SIZE,
    json_record,
    is_pii_allowed,
    publish_report,
)
from cofre.runtime import build_session
from cofre.settings import (
    BANK_TABLES,
    DAILY_TESTS,
    DataTest,
    TableSpec,
    read_data_tests,
    read_table_specs,
)
from cofre.sources.extract import Extract, Source
from cofre.sources.jdbc import Connection, Database
from cofre.streaming.runner import TriggerConfig
from cofre.warehouse import Warehouse

FAILED_DATA_TESTS = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", level=logging.INFO
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cofre", description="Run the bank's data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    for load_parser in (refresh_parser, add_command("ingest", _ingest)):
        load_parser.add_argument(
            "--data", help="a folder of extracts to load instead of the database"
        )
        load_parser.add_argument("--tables", help="a TOML file of table settings")
    add_command("build", _build)
    for test_parser in (refresh_parser, add_command("test", _test)):
        test_parser.add_argument(
            "--tests", help="a TOML file of data tests to run instead of the nine"
        )
    add_command("publish", _publish)
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "--table", default="mart.kpi_performance_geral", help="the KPI table"
    )
    report_parser.add_argument(
        "--size", type=int, default=REPORT_SIZE, help="how many customers"
    )
    add_command("sql", _sql).add_argument("query", help="a Spark SQL query")
    add_command("compact", _compact).add_argument(
        "table", help="a name such as raw.loans"
    )
    add_command("unused", _unused)
    add_command("health", _health, needs_warehouse=False).add_argument(
        "logs", help="a log file or folder"
    )
    add_command("jobs", _jobs, needs_warehouse=False)
    run_parser = add_command("run", _run, needs_warehouse=False)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of extracts")
    run_parser.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--poll-seconds", type=int, help="keep a stream running, at this interval"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of the job's numbers, dates or times; times without a zone are UTC",
    )
    run_parser.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _resolve_source_and_specs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Source, Sequence[TableSpec]]:
    specs = read_table_specs(options.tables) if options.tables else BANK_TABLES
    if options.data:
        return Extract(spark, options.data).as_delivered, specs
    return Database(spark, Connection.from_environment(os.environ)), specs


def _load_data_tests(options: argparse.Namespace) -> Sequence[DataTest]:
    return read_data_tests(options.tests) if options.tests else DAILY_TESTS


def _get_exit_code(quality_report: QualityReport) -> int:
    quality_report.results.show(truncate=False)
    return 0 if quality_report.passed else FAILED_DATA_TESTS


def _refresh(options: argparse.Namespace) -> int:
    """Run the ingest, build and test stages in sequence."""
    warehouse = _warehouse(options)
    source, specs = _resolve_source_and_specs(warehouse.spark, options)
    return _get_exit_code(
        refresh(warehouse, source, specs, _load_data_tests(options)).quality
    )


def _ingest(options: argparse.Namespace) -> None:
    """Load the source tables into the raw layer."""
    warehouse = _warehouse(options)
    ingest(warehouse, *_resolve_source_and_specs(warehouse.spark, options))


def _build(options: argparse.Namespace) -> None:
    """Rebuild the marts from the raw layer."""
    warehouse = _warehouse(options)
    publish_models(warehouse, Staging(warehouse.read_raw))


def _test(options: argparse.Namespace) -> int:
    """Run the data tests; the exit code is 3 if any fails."""
    warehouse = _warehouse(options)
    return _get_exit_code(
        run_data_tests(
            warehouse, read_stored_models(warehouse), _load_data_tests(options)
        )
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish the raw tables, staging views and rebuilt marts to the catalog."""
    print(*publish_all(_warehouse(options)), sep="\n")


def _report(options: argparse.Namespace) -> None:
    """Print the top customers as JSON; names are masked unless ALLOW_PII is 'true'."""
    warehouse = _warehouse(options)
    report_df = publish_report(warehouse, options.table, options.size, is_pii_allowed())
    for (line,) in report_df.orderBy("rank_no").select(json_record()).collect():
        print(line)


def _sql(options: argparse.Namespace) -> None:
    """Query the warehouse through views such as raw_loans or mart_dim_clientes."""
    warehouse = _warehouse(options)
    warehouse.create_views()
    warehouse.spark.sql(options.query).show(truncate=False)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table into a single plain Parquet folder and print its path."""
    table = _warehouse(options).table(options.table)
    table.compact()
    print(*table.paths())


def _unused(options: argparse.Namespace) -> None:
    """List the files and folders no longer referenced by any table."""
    for path in _warehouse(options).unused_paths():
        print(path)


def _health(options: argparse.Namespace) -> None:
    """Summarise load health per table and month from the ingestion logs."""
    health_df = summarise_load_health(build_session().read.text(options.logs))
    for row in health_df.orderBy("table_name", "month_start").toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of extracts, and show or write its result."""
    job = all_jobs()[options.job]
    trigger = (
        None
        if options.poll_seconds is None
        else TriggerConfig(poll_seconds=options.poll_seconds)
    )
    optional_kwargs = {"warehouse_dir": options.warehouse, "pace": trigger}
    job_kwargs = {name: value for name, value in optional_kwargs.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"cofre run: {options.job} takes no {' or '.join(sorted(unsupported))}"
        )
    result_df = job(
        build_session(),
        options.data,
        **job_kwargs | _parse_job_settings(job, options.set),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _parse_job_settings(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments, inferring types from the defaults."""
    parsers_by_type = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    parsers_by_name = {
        name: parsers_by_type[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in parsers_by_type
    }
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            settings[name] = parsers_by_name[name](raw_value)
        except (KeyError, ValueError):
            valid_names = ", ".join(parsers_by_name) or "none"
            raise SystemExit(
                f"cofre run: cannot set {assignment}; settings: {valid_names}"
            ) from None
    return settings


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
