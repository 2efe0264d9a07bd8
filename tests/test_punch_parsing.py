"""Punch validation and parsing against a plain Python reading of the format."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftledger.functions import format_seconds, month_name_of, month_number_of_name, punch_is_valid, punch_seconds


def python_seconds(text):
    parts = text.split(":")
    if len(parts) != 3:
        return None
    h, m, s = parts
    if not (h.isascii() and m.isascii() and s.isascii()):
        return None
    if not (h.isdigit() and m.isdigit() and s.isdigit()):
        return None
    if len(h) not in (1, 2) or len(m) != 2 or len(s) != 2:
        return None
    h, m, s = int(h), int(m), int(s)
    if h > 23 or m > 59 or s > 59:
        return None
    return h * 3600 + m * 60 + s


near_valid = st.builds(
    lambda h, m, s, pad: f"{h:0{pad}d}:{m:02d}:{s:02d}",
    st.integers(0, 30),
    st.integers(0, 70),
    st.integers(0, 70),
    st.sampled_from([1, 2, 3]),
)
junk = st.text(alphabet="0123456789: .-ab٣", min_size=0, max_size=10)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(near_valid, junk), min_size=300, max_size=300))
def test_punch_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select("p", punch_is_valid("p").alias("v"), punch_seconds("p").alias("s")).collect()
    for row in got:
        expected = python_seconds(row.p)
        assert row.s == expected, row.p
        assert bool(row.v) == (expected is not None), row.p


def test_format_round_trip(spark):
    df = spark.range(0, 86400, 97).select(F.col("id").cast("int").alias("s"))
    back = df.select("s", punch_seconds(format_seconds("s")).alias("t")).collect()
    assert all(r.s == r.t for r in back)


def test_month_names_round_trip(spark):
    df = spark.range(0, 14).select(F.col("id").cast("int").alias("n"))
    got = df.select("n", month_number_of_name(month_name_of("n")).alias("m")).collect()
    assert [(r.n, r.m) for r in got] == [(n, n if 1 <= n <= 12 else None) for n in range(14)]


def test_a_final_line_break_makes_a_punch_invalid(spark):
    df = spark.createDataFrame([("08:00:00\n",), ("08:00:00\r",), ("08:00:00",)], "t string")
    assert [r[0] for r in df.select(punch_is_valid("t")).collect()] == [False, False, True]
