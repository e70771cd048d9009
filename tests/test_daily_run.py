"""Tests for the daily run, reports and CLI, using a dataset small enough to verify by hand."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from cofre import cli
from cofre.jobs import all_jobs
from cofre.plans.daily import refresh
from cofre.plans.ingestion.loader import LoadError
from cofre.plans.marts.build import build_marts
from cofre.plans.reports.balances import customer_report, export_report, top_customers
from cofre.sources.extract import Extract
from tests.support import get_physical_plan, collect_sorted_rows, utc, write_extract

# Synthetic bank data that passes every data test.
NOW = "2024-01-01"
BANK_DATA = {
    "users": [
        (1, "João Silva", "joao@example.com", NOW),
        (2, "Maria Souza", "maria@example.com", NOW),
        (3, "Carlos Pereira", "carlos@example.com", NOW),
    ],
    "loans": [
        (1, 1, 5000, "active", 2.5, NOW),
        (2, 2, 10000, "defaulted", 3, NOW),
        (3, 3, 2000, "paid", 1.5, NOW),
    ],
    "investments": [
        (1, 1, "CDB", 1000, "2023-01-10"),
        (2, 1, "TESOURO", 500, "2023-02-15"),
        (3, 2, "FUNDO", 15000, "2023-03-01"),
    ],
    "card_transactions": [
        (1, 1, 50, "Alimentação", NOW),
        (2, 1, 120, "Transporte", NOW),
        (3, 2, 5000, "Viagem", NOW),
        (4, 3, 15, "Alimentação", NOW),
    ],
}
EXPECTED_KPIS = [
    (1, "João Silva", 1500, 5000, 170),
    (2, "Maria Souza", 15000, 0, 5000),
    (3, "Carlos Pereira", 0, 0, 15),
]
EXPECTED_REPORT = [
    {"nome": "Maria S.", "saldo": 15000, "categoria": "Varejo"},
    {"nome": "Carlos P.", "saldo": 0, "categoria": "Varejo"},
    {"nome": "João S.", "saldo": -3500, "categoria": "Varejo"},
]


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("bank"), **BANK_DATA)


@pytest.fixture(autouse=True)
def personal_data_is_hidden(monkeypatch):
    monkeypatch.delenv("ALLOW_PII", raising=False)


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    """Return a function that runs a CLI command on the warehouse using the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*args, "--warehouse", warehouse.root])


def read_export(warehouse, name: str) -> list[dict]:
    export_dir = f"{warehouse.root}/export/{name}"
    text = "".join(
        file.read_text("utf-8") for file in sorted(Path(export_dir).glob("*.json"))
    )
    return [json.loads(line, parse_float=Decimal) for line in text.splitlines()]


def test_refresh_publishes_every_layer_and_is_idempotent(spark, warehouse, bank):
    for expected_row_counts in ([3, 3, 3, 4], [0, 0, 0, 0]):
        result = refresh(warehouse, Extract(spark, bank).as_delivered)
        assert [load.rows_extracted for load in result.loads] == expected_row_counts
        assert result.quality.passed
        assert (
            collect_sorted_rows(warehouse.read_table("mart.kpi_performance_geral"))
            == EXPECTED_KPIS
        )
    defaulted_loans_sql = (
        "SELECT loan_id FROM bank_mart.fact_credito WHERE is_inadimplente"
    )
    assert collect_sorted_rows(spark.newSession().sql(defaulted_loans_sql)) == [(2,)]
    assert spark.table("stg_investments").dtypes[-1] == (
        "data_investimento",
        "timestamp",
    )
    assert set(warehouse.table_names()) == {
        *(f"{layer}.{table}" for layer in ("landing", "raw") for table in BANK_DATA),
        *("mart.dim_clientes", "mart.fact_credito", "mart.kpi_performance_geral"),
        *("meta.ingestion_metrics", "meta.data_tests"),
    }


def test_failed_load_stops_downstream_stages(spark, warehouse, bank):
    with pytest.raises(LoadError, match="loans"):
        refresh(
            warehouse,
            lambda table: Extract(spark, bank).as_delivered(table).drop("status"),
        )
    assert warehouse.table_names() == [
        "landing.users",
        "meta.ingestion_metrics",
        "raw.users",
    ]


@pytest.mark.parametrize(
    ("switch", "name"), [("true", "Maria Souza"), ("TRUE", "Maria S.")]
)
def test_report_is_unmasked_only_by_exact_allow_pii_value(
    spark, bank, monkeypatch, switch, name
):
    monkeypatch.setenv("ALLOW_PII", switch)
    assert collect_sorted_rows(customer_report(spark, bank, size=1)) == [
        (1, name, 15000, "Varejo")
    ]


def test_masked_report_leaves_no_unmasked_names_on_disk(
    spark, warehouse, bank, monkeypatch
):
    for allow_pii, expected_name in (("true", "Maria Souza"), ("", "Maria S.")):
        monkeypatch.setenv("ALLOW_PII", allow_pii)
        customer_report(spark, bank, warehouse.root)
        assert (
            spark.read.json(warehouse.export_path("customer_report")).first().nome
            == expected_name
        )
    files = [file for file in Path(warehouse.root).rglob("*") if file.is_file()]
    assert not [file for file in files if b"Souza" in file.read_bytes()]


def test_report_accepts_any_catalog_table_or_view(spark, bank):
    build_marts(spark, bank)
    spark.table("bank_mart.kpi_performance_geral").createOrReplaceTempView("some_view")
    for name in (
        "bank_mart.kpi_performance_geral",
        "kpi_performance_geral",
        "some_view",
    ):
        report_df = customer_report(spark, "no extract", kpi_table=name, size=1)
        assert collect_sorted_rows(report_df) == [(1, "Maria S.", 15000, "Varejo")]


def test_top_customers_breaks_ties_by_lowest_id_without_global_sort(spark, tmp_path):
    users = [(user_id, f"user {user_id}", None, None) for user_id in range(9, 0, -1)]
    investments = [(1, 8, "CDB", 50000, NOW), (2, 9, "CDB", 50000.01, NOW)]
    top_df = top_customers(
        spark, write_extract(tmp_path, users=users, investments=investments)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert [(name, segment) for _, name, _, segment in collect_sorted_rows(top_df)] == [
        ("user 9", "Alta Renda"),
        *((f"user {user_id}", "Varejo") for user_id in (8, 1, 2, 3)),
    ]


def test_export_overwrites_previous_export(spark, warehouse, bank, tmp_path):
    export_report(spark, bank, warehouse.root)
    assert (
        sorted(read_export(warehouse, "customers"), key=lambda row: -row["saldo"])
        == EXPECTED_REPORT
    )
    users = [(1, '"Zé" \\ Ninguém', None, None), (2, None, None, None)]
    export_report(spark, write_extract(tmp_path / "next", users=users), warehouse.root)
    assert sorted(row["nome"] for row in read_export(warehouse, "customers")) == [
        "",
        '"Zé" \\.',
    ]


def test_stages_run_as_separate_commands(warehouse, bank, run, capsys):
    config_path = Path(__file__).parent.parent / "examples" / "tables.toml"
    assert run("ingest", "--data", bank, "--tables", str(config_path)) == 0
    assert run("build") == 0
    assert run("test") == 0
    capsys.readouterr()
    assert run("report", "--table", "mart.kpi_performance_geral") == 0
    assert [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ] == EXPECTED_REPORT
    assert read_export(warehouse, "customer_report") == EXPECTED_REPORT
    assert (
        run("sql", "SELECT sum(total_investido) FROM mart_kpi_performance_geral") == 0
    )
    assert "16500.00" in capsys.readouterr().out
    assert run("test", "--tests", str(config_path.with_name("tests.toml"))) == 0
    assert "relationships" in capsys.readouterr().out
    assert run("publish") == 0
    assert warehouse.spark.newSession().table("bank_mart.stg_cards").count() == 4


def test_compaction_leaves_previous_folders_unused(warehouse, bank, run, capsys):
    metrics_table = warehouse.table("meta.ingestion_metrics")
    for _ in range(2):
        run("ingest", "--data", bank)
    previous_paths = metrics_table.paths()
    assert run("compact", metrics_table.name) == 0
    assert capsys.readouterr().out.splitlines() == metrics_table.paths()
    assert run("unused") == 0
    assert set(previous_paths) < set(capsys.readouterr().out.splitlines())
    assert metrics_table.read().count() == 2 * len(BANK_DATA)


def test_failed_data_tests_set_exit_code_but_keep_marts(
    warehouse, run, tmp_path, caplog
):
    data_dir = write_extract(
        tmp_path / "bad", **BANK_DATA | {"loans": [(1, 1, 0, "active", 1, NOW)]}
    )
    assert run("refresh", "--data", data_dir) == cli.FAILED_DATA_TESTS
    assert "stg_loans.valor_emprestimo fails positive 1 times" in caplog.text
    assert warehouse.read_table("mart.fact_credito").count() == 1


def test_cli_lists_and_runs_jobs(spark, bank, run, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    output_dir = str(tmp_path / "result")
    assert (
        run("run", "kpi_performance_geral", "--data", bank, "--output", output_dir) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == EXPECTED_KPIS
    with pytest.raises(SystemExit, match="takes no warehouse_dir"):
        run("run", "mask_names", "--data", bank)


def test_cli_sets_and_validates_job_date_parameters(warehouse, bank, run):
    assert (
        run(
            "run",
            "dim_clientes_history",
            "--data",
            bank,
            "--set=extracted_at=2025-06-01",
        )
        == 0
    )
    history_df = warehouse.read_table("mart.dim_clientes_history")
    assert collect_sorted_rows(history_df.select("valid_from").distinct()) == [
        (utc("2025-06-01"),)
    ]
    for invalid_setting in ("year=soon", "month=3"):
        with pytest.raises(
            SystemExit, match=f"cannot set {invalid_setting}; settings: year"
        ):
            run("run", "kpi_monthly_history", "--data", bank, "--set", invalid_setting)
