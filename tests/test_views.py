"""SQL access to the stored tables through temporary views."""

from freshcast.jobs import aggregates
from freshcast.sources import tables


def test_sql_over_registered_views(spark, small_dir):
    assert tables.register_views(spark, small_dir) == list(tables.TABLES)
    via_sql = spark.sql("""
        SELECT week, product_id, CAST(sum(coalesce(demand, 0)) AS BIGINT) AS popularity
        FROM (SELECT line_id, any_value(week) AS week, any_value(product_id) AS product_id,
                     any_value(demand) AS demand FROM deliveries GROUP BY line_id)
        GROUP BY week, product_id""")
    via_job = aggregates.compute_weekly_popularity(spark, small_dir).where("kind = 'product'").select(
        "week", "item_id", "popularity").withColumnRenamed("item_id", "product_id")
    assert sorted(via_sql.collect()) == sorted(via_job.collect())
