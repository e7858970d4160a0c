"""Column functions: Date cells, labels, ticket keys, file names, source typing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backlogflow.functions.dates import parse_date_cell
from backlogflow.operators.quality import header_problems
from backlogflow.functions import (
    date_label,
    file_day_of,
    had_time,
    parse_date_cell,
    queue_of,
    short_label,
    ticket_key,
    to_snapshot_date,
)
from backlogflow.operators.snapshots import select_snapshot_columns

D = dt.date


def test_date_cells(spark):
    cells = [
        ("2026-01-05", D(2026, 1, 5), False), ("2026-01-05 00:00:00", D(2026, 1, 5), False),
        ("2026-01-05 15:30:00", D(2026, 1, 5), True), ("2026-01-05T08:00:00", D(2026, 1, 5), True),
        ("05/01/2026", D(2026, 1, 5), False), ("31/02/2026", None, False), ("2026-13-01", None, False),
        ("2026-1-5", None, False), ("2026-01-05 25:00:00", None, False), (" 2026-01-05", None, False),
        ("à vérifier", None, False), ("0", None, False), ("#VALEUR!", None, False), (None, None, False),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cells], "c string")
    got = df.select("c", parse_date_cell("c").alias("d"), had_time("c").alias("t")).collect()
    assert [(r["c"], r["d"], r["t"]) for r in got] == cells


def test_labels_and_names(spark):
    p = "é" * 60
    df = spark.createDataFrame([(p,), (p + "x",), ("short",), (None,)], "e string")
    assert [r[0] for r in df.select(short_label("e")).collect()] == [p, p + "...", "short", None]
    files = spark.createDataFrame([("Q1/backlog_20260105.xlsx",), ("bad",)], "f string")
    assert [tuple(r) for r in files.select(queue_of("f"), file_day_of("f")).collect()] == [
        ("Q1", D(2026, 1, 5)), ("bad", None)]
    days = spark.createDataFrame([(D(2026, 2, 1),)], "d date")
    assert tuple(days.select(date_label("d"), date_label("d", "iso")).first()) == ("01-02", "2026-02-01")
    with pytest.raises(ValueError):
        date_label("d", "long")


def test_ticket_keys(spark):
    df = spark.createDataFrame([(123.0,), (12345678.0,), (1.5,), (None,)], "t double")
    assert [r[0] for r in df.select(ticket_key("t", T.DoubleType())).collect()] == [
        "123", "12345678", "1.5", None]
    ints = spark.createDataFrame([(7,)], "t bigint")
    assert ints.select(ticket_key("t", T.LongType())).first()[0] == "7"


def test_select_snapshot_columns_types_the_source(spark):
    src = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5, 10, 30), 10000055.0, "X", "extra")],
        "`Date` timestamp, `Référence du ticket` double, `Exception` string, Statut string",
    )
    mapping = {"Date": "snapshot_date", "Référence du ticket": "ticket_ref", "Exception": "exception"}
    out = select_snapshot_columns(src, mapping)
    assert out.columns == ["snapshot_date", "ticket_ref", "exception", "Statut"]
    assert tuple(out.first()) == (D(2026, 1, 5), "10000055", "X", "extra")
    assert select_snapshot_columns(src, mapping, keep_extra=False).columns == [
        "snapshot_date", "ticket_ref", "exception"]
    text = spark.createDataFrame([("05.01.2026",)], "d string")
    assert text.select(to_snapshot_date("d", T.StringType(), ["dd.MM.yyyy"])).first()[0] == D(2026, 1, 5)
    with pytest.raises(TypeError):
        to_snapshot_date(F.col("d"), T.BooleanType())


def test_cell_ending_in_a_line_break_is_no_date(spark):
    cells = spark.createDataFrame([("2026-01-05\n",), ("05/01/2026\n",), ("2026-01-05",)], "cell string")
    assert [row[0] is None for row in cells.select(parse_date_cell("cell")).collect()] == [True, True, False]


def test_missing_header_is_reported_beside_an_empty_one(spark):
    files = spark.createDataFrame([("q/a.xlsx", None, ["Date", None])], "extract_file string, delivered_at timestamp, headers array<string>")
    assert header_problems(files, ["Date", "Exception"]).collect()[0]["missing"] == ["Exception"]
