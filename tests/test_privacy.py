"""Test that erasure removes deleted customers and pseudonymized copies contain no PII.

All people and secrets in these tests are fictitious.
"""

import hmac
import re
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cofre.plans.daily import refresh
from cofre.plans.marts.build import MARTS
from cofre.plans.marts.staging import Staging
from cofre.plans.privacy.erasure import erase_deleted_customers
from cofre.plans.privacy.pseudonyms import pseudonymized_copy
from cofre.sources.extract import Extract
from tests.support import (
    NO_BROADCAST,
    another_run,
    failing_pointer_write,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_extract,
)

DELETED_USER_ID = 987_654_321
USERS = [
    (1, "Ana Stays", "ana@example.com", None),
    (DELETED_USER_ID, "Bia Leaves", "bia@example.com", None),
]
LOANS = [(1, 1, 10, "active", 1, None), (2, DELETED_USER_ID, 20, "active", 1, None)]
CARDS = [
    (1, DELETED_USER_ID, 5, "Lazer", None),
    (2, None, 1, "Lazer", None),
    (3, -1, None, "Lazer", None),
]


@pytest.fixture(scope="module")
def one_customer_left(tmp_path_factory) -> str:
    prior_tables = {
        "users_prior": USERS,
        "loans_prior": LOANS,
        "card_transactions_prior": CARDS,
    }
    return write_extract(
        tmp_path_factory.mktemp("left"), users=USERS[:1], **prior_tables
    )


def find_files_containing(warehouse, *terms: str) -> list[Path]:
    files = Path(warehouse.root).rglob("*.parquet")
    contents = {file: str(pq.read_table(file).to_pylist()) for file in files}
    assert contents
    return [
        file
        for file, content in contents.items()
        if any(term in content for term in terms)
    ]


def test_erasure_purges_customer_from_current_run_and_is_idempotent(
    spark, warehouse, one_customer_left
):
    erase_deleted_customers(spark, one_customer_left, warehouse.root)
    assert not find_files_containing(warehouse, "Leaves", "bia@", str(DELETED_USER_ID))
    for mart, build_mart in MARTS.items():
        rebuilt_df = build_mart(Staging(warehouse.read_raw))
        assert collect_sorted_rows(
            warehouse.read_table(f"mart.{mart}")
        ) == collect_sorted_rows(rebuilt_df)

    pointers = [
        warehouse.table(name).pointer_file() for name in warehouse.table_names()
    ]
    erase_deleted_customers(spark, one_customer_left, warehouse.root)
    assert [
        warehouse.table(name).pointer_file() for name in warehouse.table_names()
    ] == pointers


def test_erasure_completes_on_retry_and_defers_old_versions_to_retention(
    spark, warehouse, one_customer_left, caplog
):
    with another_run():
        refresh(warehouse, Extract(spark, one_customer_left).prior.as_delivered)
    with failing_pointer_write(4), pytest.raises(OSError, match="made-up crash"):
        erase_deleted_customers(spark, one_customer_left, warehouse.root)
    erase_deleted_customers(spark, one_customer_left, warehouse.root)
    fact_df = spark.table("bank_mart.fact_credito")[
        "user_id", "nome_completo", "valor_emprestimo"
    ]
    assert collect_sorted_rows(fact_df) == [(None, None, 20), (1, "Ana Stays", 10)]
    assert "may still hold erased customers" in caplog.text
    unused_paths = tuple(warehouse.unused_paths())
    assert all(
        str(f).startswith(unused_paths)
        for f in find_files_containing(warehouse, "Leaves", str(DELETED_USER_ID))
    )


def test_pseudonymized_copy_uses_hmac_ids_and_preserves_totals(
    spark, warehouse, tmp_path
):
    data_dir = write_extract(
        tmp_path / "data", users=USERS, loans=LOANS, card_transactions=CARDS
    )
    expected = {
        -1: (None, 0, 0, 1, 0),
        1: ("Ana S.", 1, 0, 0, 10),
        DELETED_USER_ID: ("Bia L.", 1, 0, 1, 25),
    }
    for secret in ("first secret", "second secret"):
        hmac_key = sha256(secret.encode()).digest()
        assert collect_sorted_rows(
            pseudonymized_copy(spark, data_dir, warehouse.root, secret)
        ) == [
            (
                user_id,
                hmac.digest(hmac_key, str(user_id).encode(), "sha256").hex(),
                *values,
            )
            for user_id, values in expected.items()
        ]
    assert not find_files_containing(
        warehouse, "Leaves", "@", str(DELETED_USER_ID), "secret"
    )
    assert (
        warehouse.read_table("shared.card_transactions")
        .where("user_id IS NULL")
        .count()
        == 1
    )


def test_copy_verification_rereads_only_ids_and_shuffles_digests(
    spark, awkward_extract
):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(
            pseudonymized_copy(spark, awkward_extract, secret="made-up")
        )
    assert len(re.findall(r"ReadSchema: struct<(?:user_)?id:bigint>", plan)) == 4
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert len(shuffle_inputs) == 3
    assert "digest" in "".join(shuffle_inputs) and "pseudonym" not in "".join(
        shuffle_inputs
    )


def test_pseudonymized_copy_counts_duplicate_rows_and_skips_null_ids(
    spark, warehouse, tmp_path
):
    users = [
        (1, "Ana Stays", None, None),
        (1, "Bia Leaves", None, None),
        (2, None, None, None),
    ]
    null_id_user = (None, "No Id", None, None)
    data_dir = write_extract(
        tmp_path, users=[*users, null_id_user], card_transactions=CARDS * 2
    )
    result = collect_sorted_rows(
        pseudonymized_copy(spark, data_dir, warehouse.root, "made-up")
    )
    assert [(user_id, *values) for user_id, _, *values in result] == [
        (-1, None, 0, 0, 2, 0),
        (1, "Bia L.", 0, 0, 0, 0),
        (2, "", 0, 0, 0, 0),
        (DELETED_USER_ID, None, 0, 0, 2, 10),
    ]
    stored_ids = collect_sorted_rows(warehouse.read_table("shared.users").select("id"))
    assert {pseudonym for (pseudonym,) in stored_ids} == {
        None,
        result[1][1],
        result[2][1],
    }


def test_pseudonymized_copy_requires_secret(spark, empty_extract, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_SECRET", raising=False)
    with pytest.raises(ValueError, match="needs a secret"):
        pseudonymized_copy(spark, empty_extract)
    monkeypatch.setenv("PSEUDONYM_SECRET", "made-up")
    assert collect_sorted_rows(pseudonymized_copy(spark, empty_extract)) == []
