"""Connected components and the jobs on pages, cars and devices that were tested by hand-built rows or laws."""

from pyspark.sql import functions as F

from rivulet.operators.components import connected_components
from rivulet.plans import cars, devices, feeds, links
from rivulet.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_components_of_chains_stars_and_odd_rows(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (9, 8), (500, 500), (None, 3), (300, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {500: 500, 300: 300}
    assert got == want
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_link_components(spark, any_root):
    rows = links.link_components(spark, any_root).cache()
    label = {r.page_id: r.component_id for r in rows.collect()}
    assert len(label) == rows.count() and rows.agg(F.countDistinct("page_id")).first()[0] == rows.count()
    parent = {p: p for p in label}

    def root_of(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for r in read_table(spark, any_root, "page_links").dropna().collect():
        a, b = root_of(r.src), root_of(r.dst)
        parent[max(a, b)] = min(a, b)
    assert all(root_of(p) == c for p, c in label.items())
    assert rows.groupBy("component_id", "component_pages").count().filter("count <> component_pages").count() == 0


def test_car_speed_tumbling(spark, any_root):
    assert_same(cars.car_speed_tumbling(spark, any_root), duck(any_root, cars.CAR_SPEED_TUMBLING_SQL))


def test_device_event_mix_hourly(spark, any_root):
    mix = devices.device_event_mix_hourly(spark, any_root).cache()
    assert mix.agg(F.sum("events")).first()[0] == devices.events(spark, any_root).count()
    assert mix.agg(F.sum("alerts")).first()[0] == devices.state_machine_alerts(spark, any_root).count()
    assert mix.filter("event_type in ('a', 'f') and alert_share < 1").count() == 0


def test_merge_into_a_table_that_does_not_exist_yet(spark, tmp_path):
    table = f"{tmp_path}/absent/raw"
    batch = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "msg_offset long, value string")
    feeds.merge_new_messages(spark, table, batch)
    feeds.merge_new_messages(spark, table, batch)
    assert spark.read.parquet(table).count() == 2
