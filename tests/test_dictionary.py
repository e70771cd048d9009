"""The data dictionary reports row and null counts per table and view without redundant scans."""

import pytest

from cofre.plans.marts.dictionary import build_data_dictionary
from cofre.warehouse import catalog
from tests.support import create_df, get_physical_plan, collect_sorted_rows

SAMPLE_ROWS = [(1, "a"), (1, "a"), (2, ""), (3, None), (None, None)]


@pytest.fixture
def dictionary(spark, warehouse):
    """Return a function that creates a table and a view over it, then builds their dictionary."""

    def build_dictionary(rows: list[tuple], query: str):
        warehouse.table("raw.things").replace(
            create_df(spark, "id long, value string", rows)
        )
        warehouse.publish_in_catalog("raw.things")
        catalog.create_view(spark, "bank_mart.stg_things", query)
        return build_data_dictionary(spark, ["bank_raw.things", "bank_mart.stg_things"])

    return build_dictionary


def test_rename_only_view_reuses_base_table_scan(dictionary):
    dictionary_df = dictionary(
        SAMPLE_ROWS, "SELECT id AS thing_id, value FROM bank_raw.things"
    )
    assert collect_sorted_rows(dictionary_df) == [
        ("bank_mart", "stg_things", "thing_id", "view", 1, 5, 1),
        ("bank_mart", "stg_things", "value", "view", 2, 5, 2),
        ("bank_raw", "things", "id", "table", 1, 5, 1),
        ("bank_raw", "things", "value", "table", 2, 5, 2),
    ]
    executed_plan = get_physical_plan(dictionary_df).partition("Initial Plan")[0]
    assert executed_plan.count("Scan parquet") == 1


@pytest.mark.parametrize(
    ("rows", "query", "counts"),
    [
        (SAMPLE_ROWS, "SELECT value, id FROM bank_raw.things", [(5, 1), (5, 2)]),
        (SAMPLE_ROWS, "SELECT * FROM bank_raw.things WHERE id > 1", [(2, 0), (2, 1)]),
        (
            SAMPLE_ROWS,
            "SELECT id, nullif(value, '') AS value FROM bank_raw.things",
            [(5, 1), (5, 3)],
        ),
        ([], "SELECT * FROM bank_raw.things", [(0, 0), (0, 0)]),
    ],
    ids=["reordered", "filtered", "computed", "empty"],
)
def test_other_views_report_their_own_row_and_null_counts(
    dictionary, rows, query, counts
):
    actual_rows = collect_sorted_rows(dictionary(rows, query))
    assert [row[-2:] for row in actual_rows if row[1] == "stg_things"] == counts
