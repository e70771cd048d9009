"""Upsert a batch into a stored table by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.operators.checks import check_required_columns, check_unique
from cofre.runtime import concurrently
from cofre.warehouse import Batch, Change, Table, key_bounds


class DuplicateKeyError(ValueError):
    """Raised when a batch has duplicate keys, which would make the merge result undefined."""


def prepare_merge(
    target: Table, batch: Batch, key: str, is_snapshot: bool = False
) -> Change:
    """Validate a staged batch and rewrite the files containing the rows it replaces.

    Finding those files scans only the target's key column and, with `key_bounds`, only the batch's
    key range. For a batch of new sequential keys, Parquet statistics prune the entire table.
    If the batch is a full snapshot of the source (``is_snapshot``), this upfront scan is not
    needed; see `Table.prepare_upsert`.

    Raises:
        MissingColumnsError: The batch is missing a target column.
        DuplicateKeyError: The batch contains a duplicate non-null key.
    """
    target_schema = target.schema()
    check_required_columns(batch.rows, target_schema.names, target.name)
    if any(
        field.dataType != batch.schema[field.name].dataType for field in target_schema
    ):
        cast_df = batch.rows.select(
            [F.col(c.name).cast(c.dataType) for c in target_schema]
        )
        batch = target.stage(cast_df, key_bounds(cast_df, key))
    with concurrently(target.spark) as submit:
        duplicate_check = submit(check_unique(batch.rows, key).first)
        # For snapshots, wait for the check first: duplicate keys would fan out the join.
        is_snapshot = is_snapshot and not duplicate_check.result()
        change = target.prepare_upsert(batch, [key], is_snapshot=is_snapshot)
    if duplicate_check.result():
        raise DuplicateKeyError(
            f"The batch for {target.name} repeats {key} {duplicate_check.result()[0]}"
        )
    return change


def merge_upsert(target: Table, source_df: DataFrame, key: str) -> None:
    """Upsert ``source_df`` into ``target``, updating rows that match by key and inserting the rest.

    Matched rows take every column from the source, including nulls. Null keys never match, no rows
    are deleted, and the target schema is preserved. On failure, the target is left unchanged.
    """
    prepare_merge(
        target, target.stage(source_df, key_bounds(source_df, key)), key
    ).publish()
