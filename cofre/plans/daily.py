"""The daily pipeline: ingest the source tables, rebuild the models and run the data tests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cofre.plans.ingestion.loader import LoadResult, ingest
from cofre.plans.ingestion.loads import seed_raw
from cofre.plans.marts.build import publish_models
from cofre.plans.marts.staging import Staging
from cofre.plans.quality.data_tests import QualityReport, run_data_tests
from cofre.settings import BANK_TABLES, DAILY_TESTS, DataTest, TableSpec
from cofre.sources.extract import Extract, Source
from cofre.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of each stage of a run."""

    loads: list[LoadResult]
    models: dict[str, DataFrame]
    quality: QualityReport


def refresh(
    warehouse: Warehouse,
    source: Source,
    specs: Sequence[TableSpec] = BANK_TABLES,
    tests: Sequence[DataTest] = DAILY_TESTS,
) -> RefreshResult:
    """Ingest, publish the models and test them. An error aborts the run, and retrying is safe.

    Failed data tests do not raise: they are reported, and the marts stay published.
    """
    loads = ingest(warehouse, source, specs)
    models = publish_models(warehouse, Staging(warehouse.read_raw))
    return RefreshResult(loads, models, run_data_tests(warehouse, models, tests))


def daily_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load incrementally, rebuild the models, run the data tests and return the KPI table.

    Raw tables that do not exist yet are seeded from the prior extract.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    seed_raw(warehouse, extract.prior.table, BANK_TABLES)
    return refresh(warehouse, extract.as_delivered).models["kpi_performance_geral"]
