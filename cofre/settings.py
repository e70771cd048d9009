"""Load settings for source tables, data test definitions and business constants."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

from cofre.sources.schemas import SCHEMAS

LOAN_STATUSES = ("active", "paid", "defaulted")
# Minimum and maximum accepted loan amount, inclusive.
LOAN_AMOUNT_RANGE = (0, 1_000_000)
CHECK_TYPES = (
    "unique",
    "not_null",
    "positive",
    "accepted_range",
    "accepted_values",
    "relationships",
)


@dataclass(frozen=True)
class TableSpec:
    """Load settings for one table.

    Attributes:
        name: The table's name at the source and in the landing and raw layers.
        primary_key: The merge key. A table without one is overwritten.
        required_columns: Columns that must be present or the load fails. Extra columns are allowed.
        date_columns: Columns converted to UTC timestamps, where present.
        date_layouts: Non-ISO string formats accepted per date column; see `parse_layout`.
        incremental: Load only rows with ``timestamp_column`` past the raw table's high-water mark.
        timestamp_column: The cursor column for incremental loads.
        lookback: How long before the raw table's high-water mark an incremental batch starts.
        merge_strategy: ``merge`` upserts by key; ``replace`` does a full refresh from the source.
        rowcount_warning_pct: The percentage change in batch row count that triggers a warning.
        business_rules: SQL predicates that every row is expected to satisfy.
        audit_source: Scan the date columns of the whole source during an incremental load, to
            count its rows and warn about undated ones, which an incremental batch never includes.
    """

    name: str
    primary_key: str | None = "id"
    required_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    date_layouts: Mapping[str, Sequence[str]] = field(default_factory=dict, hash=False)
    incremental: bool = False
    timestamp_column: str | None = None
    lookback: timedelta = timedelta(0)
    merge_strategy: str = "merge"
    rowcount_warning_pct: float = 30
    business_rules: tuple[str, ...] = ()
    audit_source: bool = True

    @property
    def replaces(self) -> bool:
        """Whether a load overwrites the raw table."""
        return self.merge_strategy == "replace" or not self.primary_key

    @property
    def selects_new_rows(self) -> bool:
        """Whether a load filters by timestamp. Overwrites never do, as that would lose history."""
        return (
            self.incremental and self.timestamp_column is not None and not self.replaces
        )


def _make_incremental_spec(
    name: str, timestamp_column: str, business_rules: tuple[str, ...] = ()
) -> TableSpec:
    return TableSpec(
        name,
        required_columns=tuple(SCHEMAS[name].names),
        date_columns=(timestamp_column,),
        incremental=True,
        timestamp_column=timestamp_column,
        business_rules=business_rules,
    )


USERS = _make_incremental_spec("users", "created_at")
LOANS = _make_incremental_spec(
    "loans", "created_at", business_rules=(f"status IN {LOAN_STATUSES}",)
)
INVESTMENTS = _make_incremental_spec("investments", "date_invested")
CARD_TRANSACTIONS = _make_incremental_spec("card_transactions", "transaction_date")
CARD_FEED = TableSpec("card_feed", date_columns=("transaction_date",))
CARD_FEED_ARCHIVE = TableSpec(
    CARD_FEED.name,
    primary_key=None,
    required_columns=tuple(SCHEMAS[CARD_FEED.name].names),
    date_columns=("transaction_date", "changed_at"),
    date_layouts={"transaction_date": ("%d/%m/%Y %H:%M", "%Y-%m")},
)

ACTIVITY_TABLES = (LOANS, INVESTMENTS, CARD_TRANSACTIONS)
BANK_TABLES = (USERS, *ACTIVITY_TABLES)


@dataclass(frozen=True)
class DataTest:
    """A check from `CHECK_TYPES` applied to one model column. Nulls fail only ``not_null``.

    Attributes:
        lowest, highest: Inclusive bounds for ``accepted_range``; either may be omitted.
        values: The allowed values for ``accepted_values``.
        target: The referenced ``model.column`` for ``relationships``; it must contain every value.
    """

    model: str
    column: str
    check: str
    lowest: float | None = None
    highest: float | None = None
    values: tuple = ()
    target: str = ""

    def __post_init__(self):
        label = f"The test of {self.model}.{self.column}"
        if self.check not in CHECK_TYPES:
            raise ValueError(
                f"{label} has the unknown check {self.check}; use {', '.join(CHECK_TYPES)}"
            )
        required_settings = {
            "accepted_range": (
                "lowest or highest",
                (self.lowest, self.highest) != (None, None),
            ),
            "accepted_values": ("values", self.values),
            "relationships": (
                "a target of the form model.column",
                self.target.count(".") == 1,
            ),
        }
        setting, is_provided = required_settings.get(self.check, (None, True))
        if not is_provided:
            raise ValueError(f"{label} needs {setting}")


USER_TESTS = (
    DataTest("stg_users", "user_id", "unique"),
    DataTest("stg_users", "user_id", "not_null"),
    DataTest("stg_users", "email", "unique"),
    DataTest("stg_users", "email", "not_null"),
)
LOAN_TESTS = (
    DataTest("stg_loans", "loan_id", "unique"),
    DataTest("stg_loans", "loan_id", "not_null"),
    DataTest("stg_loans", "valor_emprestimo", "not_null"),
    DataTest("stg_loans", "valor_emprestimo", "accepted_range", *LOAN_AMOUNT_RANGE),
    DataTest("stg_loans", "valor_emprestimo", "positive"),
)
DAILY_TESTS = (*USER_TESTS, *LOAN_TESTS)
EXTENDED_TESTS = (
    DataTest("dim_clientes", "email", "unique"),
    DataTest("stg_cards", "transaction_id", "unique"),
    DataTest("stg_cards", "data_transacao", "not_null"),
    DataTest("stg_loans", "valor_emprestimo", "accepted_range", *LOAN_AMOUNT_RANGE),
    DataTest("stg_loans", "taxa_juros", "accepted_range", 0, 100),
    DataTest("stg_investments", "valor_investido", "accepted_range", lowest=0),
    DataTest("stg_cards", "valor_transacao", "accepted_range", highest=10_000),
    DataTest("kpi_performance_geral", "total_divida_ativa", "accepted_range", lowest=0),
    DataTest("fact_credito", "status", "accepted_values", values=LOAN_STATUSES),
    DataTest("stg_cards", "user_id", "relationships", target="dim_clientes.user_id"),
)


def read_table_specs(path: str) -> tuple[TableSpec, ...]:
    """Read table specs from a TOML file with one ``[[tables]]`` entry per table, in load order.

    The keys are the attributes of `TableSpec`, with ``lookback_days`` for the lookback.
    """
    return tuple(
        TableSpec(lookback=timedelta(days=entry.pop("lookback_days", 0)), **entry)
        for entry in _read_toml_entries(path, "tables")
    )


def read_data_tests(path: str) -> tuple[DataTest, ...]:
    """Read tests from a TOML file whose ``[[tests]]`` entries have the attributes of `DataTest`."""
    return tuple(DataTest(**entry) for entry in _read_toml_entries(path, "tests"))


def _read_toml_entries(path: str, section: str) -> list[dict]:
    return [
        {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in entry.items()
        }
        for entry in tomllib.loads(Path(path).read_text(encoding="utf-8")).get(
            section, []
        )
    ]
