"""Tests for the timestamp, text and money column expressions."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cofre.functions.money import money_sum, safe_divide
from cofre.functions.text import fold_text, mask_name
from cofre.functions.times import parse_timestamp, shift_timestamp, utc_date, utc_month
from tests.support import create_df, collect_sorted_rows, utc


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(df.select("text", column_fn("text"))))


def test_parses_iso_strings_as_utc(spark):
    expected = {
        "2023-01-01": utc("2023-01-01"),
        "  2023-01-01 10:00:00 ": utc("2023-01-01 10:00"),
        "2023-01-01T10:00:00Z": utc("2023-01-01 10:00"),
        "2023-01-01T10:00:00-03:00": utc("2023-01-01 13:00"),
        "2023-01-01T10:00:00.5+18:00": utc("2022-12-31 16:00:00.5"),
        "2023-01-01T23:59:59.999999999": utc("2023-01-01 23:59:59.999999"),
        "2024-03-10 02:30:00": utc("2024-03-10 02:30"),
        "2024-02-29": utc("2024-02-29"),
        "1582-10-10": utc("1582-10-10"),
    }
    assert apply_to_texts(spark, parse_timestamp, expected) == expected


def test_unsupported_formats_and_invalid_timestamps_parse_to_null(spark):
    # Synthetic, deliberately malformed dates.
    texts = [
        *(
            None,
            "",
            "x",
            "now",
            "2023",
            "2023-02",
            "2023-1-1",
            "17/03/2025",
            "1738411200",
        ),
        *("2023-02-29", "0000-01-01", "2023-01-01T24:00:00", "2023-01-01 10:00:60"),
        *(
            "2023-01-01T10:00",
            "2023-01-01t10:00:00",
            "2023-01-01Z",
            "2023-01-01\n",
            "\t2023-01-01",
        ),
        *("2023-01-01T10:00:00.", "2023-01-01T10:00:00.1234567890", "２０２３-01-01"),
        *(
            "2023-01-01T10:00:00+18:01",
            "2023-01-01T10:00:00+05:60",
            "2023-01-01T10:00:00+0300",
        ),
    ]
    assert apply_to_texts(spark, parse_timestamp, texts) == dict.fromkeys(texts)


def test_date_functions_ignore_session_time_zone(spark):
    timestamps_df = create_df(
        spark, "at timestamp", [("1969-12-31 23:59:59.5",), ("2024-03-01 00:00:00",)]
    )
    result_df = timestamps_df.select(
        utc_date("at"), utc_month("at"), shift_timestamp("at", timedelta(days=30))
    )
    assert collect_sorted_rows(result_df) == [
        (date(1969, 12, 31), date(1969, 12, 1), utc("1970-01-30 23:59:59.5")),
        (date(2024, 3, 1), date(2024, 3, 1), utc("2024-03-31")),
    ]


def test_masks_names_idempotently(spark):
    # Synthetic names.
    expected = {
        None: "",
        "": "",
        " \t ": " \t ",
        " Ana ": "Ana",
        "  Ana   Maria Costa": "Ana M.",
        "Maria da Silva": "Maria d.",
        "Bia\tLuz": "Bia L.",
        "Ivo\x0bPaz\r\n": "Ivo P.",
        "Caio\u00a0Rei": "Caio\u00a0Rei",
        "Gil E\u0301den": "Gil E.",
        "Eva \U00020000x": "Eva \U00020000.",
    }
    assert apply_to_texts(spark, mask_name, expected) == expected
    assert (
        apply_to_texts(spark, lambda name: mask_name(mask_name(name)), expected)
        == expected
    )


def test_fold_text_only_lowercases_and_trims_spaces(spark):
    expected = {
        " SAÚDE ": "saúde",
        "Sau\u0301de": "sau\u0301de",
        "A\t": "a\t",
        None: None,
    }
    assert apply_to_texts(spark, fold_text, expected) == expected


def test_money_sum_stays_exact_beyond_input_precision(spark):
    amounts_df = create_df(
        spark, "amount decimal(10,2)", [(99999999.99,), (0.02,), (None,)]
    )
    assert collect_sorted_rows(amounts_df.agg(money_sum("amount"))) == [
        (Decimal("100000000.01"),)
    ]
    zero_total_df = amounts_df.where("amount IS NULL").agg(
        money_sum("amount").alias("total")
    )
    assert collect_sorted_rows(
        zero_total_df.select("total", safe_divide(F.lit(1), F.col("total")))
    ) == [(0, None)]
