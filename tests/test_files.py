"""Reading files on disk and writing them back: CSV sources and legacy text round trips."""

from pyspark.sql import functions as F

from freshcast.jobs.exports import TRAINING_TEXT_FOLDERS
from freshcast.operators import pairs
from freshcast.schema import BASKET_FIELDS, FEATURE_COLUMNS
from freshcast.sources import files, legacy, sinks
from freshcast.functions import text_forms


def test_sales_and_request_csv(spark, tmp_path):
    sales = tmp_path / "sales.csv"
    sales.write_text("week,depot,channel,route,client,product,units,amount,returned_units,returned_amount,demand\n"
                     "3,10,1,7,1,100,2,20.5,0,0.0,2\n3,10,1,7,1,200,4,8.0,0,0.0,7x\n")
    strict_rows = files.read_sales_csv(spark, str(sales))
    assert strict_rows.schema["week"].dataType.simpleString() == "int"
    lenient = files.read_sales_csv(spark, str(sales), lenient_demand=True)
    assert sorted(r.demand for r in lenient.collect()) == [2, 7]
    requests = tmp_path / "requests.csv"
    requests.write_text("id,week,depot,channel,route,client,product\n0,10,10,1,7,1,100\n")
    assert files.read_requests_csv(spark, str(requests)).first().id == 0


def test_pair_and_training_text_round_trip(spark, tmp_path):
    rows = [(0, 3, 1, 100, 10), (1, 3, 1, 200, 10), (2, 3, 1, 200, 10), (3, 4, 2, 100, 20), (4, 4, 2, 300, 10)]
    lines = spark.createDataFrame(rows, "line_id long, week int, client_id long, product_id long, depot_id long")
    counts = pairs.weekly_pair_counts(lines)
    text = counts.select("kind", "week", text_forms.pair_line(F.col("item_a"), F.col("item_b"), F.col("clients")).alias("line"))
    folder = F.concat(F.lit("week"), F.col("week").cast("string"),
                      F.when(F.col("kind") == "product", F.lit("ProductMatrix")).otherwise(F.lit("DepotMatrix")))
    out = str(tmp_path / "pairs")
    sinks.write_text_folders(text.withColumn("folder", folder), out, "folder")
    read = files.read_lines(spark, out + "/*/*.txt")
    back, bad = legacy.import_pair_counts(read)
    assert bad.count() == 0
    assert sorted((r.kind, r.week, r.item_a, r.item_b, r.clients) for r in back.collect()) == \
        sorted(tuple(r) for r in counts.select("kind", "week", "item_a", "item_b", "clients").collect())

    values = list(range(len(FEATURE_COLUMNS) + 1))
    line = text_forms.int_list_line([F.lit(v) for v in values])
    row = spark.range(1).select(F.lit("legacy/" + TRAINING_TEXT_FOLDERS["next_week"] + "/part-00000").alias("path"),
                                F.lit(1).cast("long").alias("line_no"), line.alias("line"))
    parsed, bad = legacy.import_training_rows(row)
    assert bad.count() == 0
    got = parsed.first()
    assert [got[c] for c in FEATURE_COLUMNS] + [got["demand"]] == values


def test_basket_text_round_trip(spark):
    rows = [(0, 3, 7, 10, 1, 100, 2, 20.5, 0, 0.0, 2), (1, 3, 7, 10, 1, 200, 4, 1.25e7, 1, 3.75, 3),
            (2, 3, 8, 20, 4, 100, 1, 0.1, 0, 0.0, 0)]
    lines = spark.createDataFrame(rows, "line_id long, week int, client_id long, depot_id long, channel_id long, "
                                        "product_id long, sale_units long, sale_amount double, return_units long, "
                                        "return_amount double, demand long")
    baskets = pairs.client_baskets(lines)
    text = baskets.select(F.lit("legacy/week3objectoutput/part-00000").alias("path"),
                          F.col("client_id").alias("line_no"),
                          text_forms.basket_line(F.col("client_id"), F.col("lines"), BASKET_FIELDS,
                                                 {"sale_amount", "return_amount"}).alias("line"))
    back, bad = legacy.import_baskets(text)
    assert bad.count() == 0
    got = sorted((r.client_id, r.depot_id, r.channel_id, r.product_id, r.sale_units, r.sale_amount,
                  r.return_units, r.return_amount, r.demand) for r in back.collect())
    assert got == sorted((r[2], *r[3:]) for r in rows)


def test_lines_are_numbered_whatever_the_blocks(spark, tmp_path):
    """Blocks of 64 bytes cut most lines; some hold no line's start at all."""
    texts = {"a.txt": "".join(f"line {k} é\r\n" for k in range(300)) + "\n\n" + "long " * 100 + "\nlast, unended", "b.txt": "one\n\n", "c.txt": "", "d.txt": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = sorted((name, k + 1, line) for name, text in texts.items() for k, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") or not text else text.split("\n")))
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64b", "1000b", whole):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = files.read_lines(spark, str(tmp_path)).collect()
            assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in found) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
