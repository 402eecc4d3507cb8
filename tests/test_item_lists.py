from collections import defaultdict

from freshcast.jobs import aggregates
from tests.conftest import duck


def test_lists_hold_every_line_once(spark, small_dir):
    lines = duck(small_dir).execute("SELECT DISTINCT line_id, week, client_id, product_id, depot_id, coalesce(demand, 0) FROM deliveries").fetchall()
    for job, item in ((aggregates.client_product_lists, 3), (aggregates.client_depot_lists, 4)):
        wanted = defaultdict(list)
        for line in lines:
            wanted[line[1], line[2]].append((line[item], line[5]))
        found = {(r.week, r.client_id): [tuple(entry) for entry in r["items"]] for r in job(spark, small_dir).collect()}
        assert found == {key: sorted(entries) for key, entries in wanted.items()}
