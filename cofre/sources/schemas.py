"""Schemas for the bank's source tables, change feeds and ingestion metrics."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_AMOUNT = DecimalType(10, 2)
_RATE = DecimalType(5, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "users": _build_schema(id=_ID, name=_TEXT, email=_TEXT, created_at=_TIME),
    "loans": _build_schema(
        id=_ID,
        user_id=_ID,
        amount=_AMOUNT,
        status=_TEXT,
        interest_rate=_RATE,
        created_at=_TIME,
    ),
    "investments": _build_schema(
        id=_ID, user_id=_ID, type=_TEXT, amount=_AMOUNT, date_invested=DateType()
    ),
    "card_transactions": _build_schema(
        id=_ID, user_id=_ID, amount=_AMOUNT, category=_TEXT, transaction_date=_TIME
    ),
    "card_feed": _build_schema(
        feed_seq=_ID,
        id=_ID,
        user_id=_ID,
        amount=_AMOUNT,
        category=_TEXT,
        transaction_date=_TEXT,
        changed_at=_TIME,
    ),
    "loan_feed": _build_schema(
        feed_seq=_ID,
        id=_ID,
        user_id=_ID,
        amount=_AMOUNT,
        status=_TEXT,
        interest_rate=_RATE,
        created_at=_TIME,
        changed_at=_TIME,
    ),
    "ingestion_metrics": _build_schema(
        table_name=_TEXT,
        rows_extracted=LongType(),
        extraction_time_sec=DoubleType(),
        load_time_sec=DoubleType(),
        logged_at=_TIME,
    ),
}
