"""Lenient labels, strict CSV ingest and legacy text parsing."""

import pytest
from pyspark.sql import functions as F

from freshcast.functions.parsing import lenient_int
from freshcast.sources import legacy, sales_text

LENIENT = [("7", 7), (" 7 ", 7), ("7x", 7), ("7.", 7), ("12;", 12), ("-3", -3), ("7.5", 0), ("7xy", 0),
           ("x", 0), ("", 0), ("7e1", 0), ("٧", 7), ("+4", 4), ("7x ", 0), ("12345678901234567890", 0), ("9223372036854775807", 9223372036854775807)]


def test_lenient_int(spark):
    df = spark.createDataFrame([(v,) for v, _ in LENIENT], "raw string")
    got = [r.d for r in df.select(lenient_int(F.col("raw")).alias("d")).collect()]
    assert got == [d for _, d in LENIENT]


def lines_df(spark, lines, source="incoming/week3/batch_000_000.csv"):
    return spark.createDataFrame([(source, i + 1, l) for i, l in enumerate(lines)],
                                 "source_file string, line_no long, line string")


def test_ingest_classifies_every_line(spark):
    # Made-up upload: header, good lines (one with \r), a repeated header, a blank line,
    # a short line, a non-numeric client, damaged demand and an over-long line.
    lines = [
        "week,depot,channel,route,client,product,units,amount,returned_units,returned_amount,demand",
        "3,10,1,7,1,100,2,20.5,0,0.0,2",
        "3,10,1,7,1,100,2,20.5,0,0.0,2\r",
        "week,depot,channel,route,client,product,units,amount,returned_units,returned_amount,demand",
        "",
        "3,10,1,7,1,100,2",
        "3,10,1,7,abc,100,2,20.5,0,0.0,2",
        "3,10,1,7,1,100,2,20.5,0,0.0,7x",
        "3,10,1,7,1,100,2,20.5,0,0.0,2,extra-field-" + "y" * 500,
        "-4,10,,7,1,100,2,20.5,0,0.0,2",
    ]
    typed, rejected, skipped = sales_text.parse_sales_lines(lines_df(spark, lines))
    assert typed.count() == 2 and skipped.count() == 3 and rejected.count() == 5
    assert typed.count() + rejected.count() + skipped.count() == len(lines)
    row = typed.orderBy("line_no").first()
    assert (row.week, row.client_id, row.sale_amount, row.demand) == (3, 1, 20.5, 2)
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons[6] == "expected 11 fields" and reasons[7] == "client_id is not an integer"


def test_clean_demand_keeps_raw_text(spark):
    lines = ["week,depot,channel,route,client,product,units,amount,returned_units,returned_amount,demand",
             "3,10,1,7,1,100,2,20.5,0,0.0, 7 \r", "3,10,1,7,1,100,2,20.5,0,0.0,12;", "no commas here"]
    got = [(r.raw_demand, r.demand) for r in sales_text.lenient_demand(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [(" 7 ", 7), ("12;", 12), ("no commas here", 0)]


def legacy_df(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_legacy_imports_reject_malformed(spark):
    rows = [
        ("legacy/week5objectoutput/part-00000", 1, "(7,CompactBuffer((10,1,100,2,20.5,0,0.0,2), (10,1,200,4,8.0,0,0.0,4)))"),
        ("legacy/week5objectoutput/part-00000", 2, "(8,CompactBuffer((10,1,100,2,20.5,0,0.0"),
        ("legacy/week5ProductMatrix/part-00000", 1, "(100#200,2)"),
        ("legacy/week5ProductMatrix/part-00000", 2, "(100#200, 2)"),
        ("legacy/week6DepotPopularity/part-00001", 1, "(10, 11)"),
        ("legacy/week6DepotPopularity/part-00001", 2, "(10,11)"),
        ("legacy/week34567to8Formated/part-00000", 1, "[" + ", ".join(str(i) for i in range(33)) + "]"),
        ("legacy/week34567to8Formated/part-00000", 2, "[" + ", ".join(str(i) for i in range(32)) + "]"),
        ("legacy/week56789to11Formated/part-00000", 1, "[9007199254740993, " + ", ".join("1" for _ in range(32)) + "]"),
    ]
    df = legacy_df(spark, rows)
    baskets, bad_b = legacy.import_baskets(df)
    assert [(r.elem, r.client_id, r.product_id, r.sale_amount) for r in baskets.orderBy("elem").collect()] == \
        [(1, 7, 100, 20.5), (2, 7, 200, 8.0)]
    assert [(r.line_no) for r in bad_b.collect()] == [2]
    pair_rows, bad_p = legacy.import_pair_counts(df)
    assert [(r.kind, r.week, r.item_a, r.item_b, r.clients) for r in pair_rows.collect()] == [("product", 5, 100, 200, 2)]
    assert bad_p.count() == 1
    pop, bad_pop = legacy.import_popularity(df)
    assert [(r.kind, r.week, r.item_id, r.popularity) for r in pop.collect()] == [("depot", 6, 10, 11)]
    train, bad_t = legacy.import_training_rows(df)
    r = train.first()
    assert r.horizon == "next_week" and r.h1_product == 0 and r.depot_popularity == 31 and r.demand == 32
    assert bad_t.count() == 1
    score, _ = legacy.import_scoring_rows(df)
    assert score.first().id == 9007199254740993 and score.first().week == 11


@pytest.mark.parametrize("value", [20.5, 0.0, 1e7, 1.25e-5, -3.75e21, 171.5])
def test_plain_decimal_round_trips(spark, value):
    from freshcast.functions.text_forms import plain_decimal
    text = spark.createDataFrame([(value,)], "v double").select(plain_decimal(F.col("v"))).first()[0]
    assert "E" not in text and "." in text and float(text) == value


def test_only_one_carriage_return_is_part_of_the_line_end(spark):
    """A line that was deliberately given two carriage returns keeps one, which is no digit."""
    from freshcast.sources.sales_text import lenient_demand, parse_sales_lines
    good = "3,1,1,1,5,7,1,2.5,0,0.0,1"
    lines = spark.createDataFrame([("f", 1, good + "\r"), ("f", 2, good + "\r\r")], "source_file string, line_no long, line string")
    typed, rejected, _ = parse_sales_lines(lines)
    assert ([r.line_no for r in typed.collect()], [r.line_no for r in rejected.collect()]) == ([1], [2])
    assert [r.raw_demand for r in lenient_demand(lines).orderBy("line_no").collect()] == ["1", "1\r"]


def test_basket_of_any_size_loads(spark):
    from freshcast.sources.legacy import import_baskets
    line = "(5,CompactBuffer(" + ", ".join(["(1,1,7,2,2.5,0,0.0,2)"] * 50_000) + "))"
    rows, bad = import_baskets(spark.createDataFrame([("legacy/week5objectoutput/part-0", 1, line), ("legacy/week5objectoutput/part-0", 2, line[:-9])],
                                                     "path string, line_no long, line string"))
    assert (rows.count(), [r.line_no for r in bad.collect()]) == (50_000, [2])
