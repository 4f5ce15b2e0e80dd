from datetime import date, datetime

from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import IntegerType

from shopmart.functions import dates, parsing, text


def evaluate(spark, data_type: str, column_fn, cases: dict) -> dict:
    """Apply `column_fn` to a column of the keys of `cases` and map each input to its result."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_iso_year_week_uses_week_based_year(spark):
    cases = {date(2024, 12, 30): "2025-W01", date(2021, 1, 3): "2020-W53"}
    assert evaluate(spark, "date", dates.iso_year_week, cases) == cases


def test_date_keys_round_trip(spark):
    cases = {
        day: day
        for day in (date(2024, 2, 29), date(1969, 12, 31), date(9999, 12, 31), None)
    }
    assert (
        evaluate(spark, "date", lambda d: dates.date_from_key(dates.date_key(d)), cases)
        == cases
    )


def test_seconds_and_days_count_boundaries_and_hours_measure_elapsed_time(spark):
    def compute_time_diffs(interval):
        diff_fns = (dates.seconds_between, dates.days_between, dates.hours_between)
        return struct(
            *[diff_fn(interval["start"], interval["end"]) for diff_fn in diff_fns]
        )

    cases = {
        (
            datetime(2024, 1, 1, 23, 59, 59, 900000),
            datetime(2024, 1, 2, 0, 0, 1, 700000),
        ): ((2, 1, 0.0005)),
        (
            datetime(1969, 12, 31, 23, 59, 58, 500000),
            datetime(1970, 1, 1, 0, 0, 0, 300000),
        ): ((2, 1, 0.0005)),
        # This interval spans the start of daylight saving time in the session time zone.
        (datetime(2024, 3, 10, 4), datetime(2024, 3, 10, 1)): (-10800, 0, -3.0),
    }
    assert (
        evaluate(
            spark,
            "struct<start timestamp_ntz, end timestamp_ntz>",
            compute_time_diffs,
            cases,
        )
        == cases
    )


def test_extracts_email_local_part_and_domain(spark):
    def split_email(email):
        return struct(text.email_local(email), text.email_domain(email))

    # Synthetic email addresses.
    cases = {
        "ann@mail.example": ("ann", "mail.example"),
        "a@b@c": ("a", "b"),
        "noat": ("noat", None),
        "@": ("", ""),
        None: (None, None),
    }
    assert evaluate(spark, "string", split_email, cases) == cases


def test_parses_page_uri(spark):
    no_match = ["", "", "", ""]
    cases = {
        "/product/007?x=1": ["007", "", "", ""],
        "/product/abc": no_match,
        "/product/١٢": no_match,
        "/Product/1": no_match,
        "/shop/product/1": no_match,
        "/department/men/category/a b/brand/é?q/rest": ["", "men", "a b", "é?q"],
        "/department/men/category/a\nb/brand/c": ["", "men", "a\nb", "c"],
        "/department/men/category//brand/c": no_match,
        "/department/men/category/a/brand/": no_match,
        None: [None] * 4,
    }
    parsed = evaluate(
        spark, "string", lambda uri: array(*text.parse_page_uri(uri).values()), cases
    )
    assert parsed == cases


def test_parses_csv_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""", c ,""': ["a,b", 'say "hi"', " c ", ""],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        '"unclosed,b': None,
        'stray"quote,b': None,
        '"a"b,c': None,
        None: None,
    }
    assert evaluate(spark, "string", parsing.csv_fields, cases) == cases


def test_parses_timestamps_to_utc(spark):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-1-1 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00+25",
        "2024-01-01 00:00:00\n",
        "soon",
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 08:00:00.5+09": datetime(2023, 12, 31, 23, 0, 0, 500000),
        "2024-02-28 23:00:00-05:30": datetime(2024, 2, 29, 4, 30),
        "1500-01-01 00:00:00+00:00": datetime(1500, 1, 1),
        **dict.fromkeys(invalid_timestamps),
    }
    assert evaluate(spark, "string", parsing.utc_time, cases) == cases


def test_parse_strict_rejects_malformed_and_out_of_range_integers(spark):
    cases = {
        "007": 7,
        "-3": -3,
        **dict.fromkeys(["", " 1", "1.0", "1e3", "one", str(2**31)]),
    }
    parsed = evaluate(
        spark, "string", lambda v: parsing.parse_strict(v, IntegerType()), cases
    )
    assert parsed == cases
