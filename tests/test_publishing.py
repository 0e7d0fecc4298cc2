"""Published tables: replaced under their names, all at once, and untouched by a refresh that stops."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans.pipeline import MARTS, build_marts, changed_rows, publish_clean_views, refresh_marts, with_load
from shelfwise.plans import staging
from shelfwise.plans.lineage import SupplyChain
from shelfwise.session import run_dir
from shelfwise.sources.feeds import feed_schema
from shelfwise.sources.tables import PublishedTables


def values(df) -> list:
    return sorted(r[0] for r in df.collect())


def test_tables_change_together(spark):
    tables = PublishedTables(spark, run_dir(spark, "published"))
    assert tables.folders() == {} and tables.version() == 0
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    first = tables.refresh()
    first.write(spark.range(3), "a")
    first.write(spark.range(4), "b")
    assert tables.folders() == {}  # nothing shows before the refresh is published
    first.publish()
    stopped = tables.refresh()
    stopped.write(spark.range(9), "a")
    assert tables.read("a").count() == 3
    second = tables.refresh()
    second.write(spark.range(5), "a")
    second.publish()
    assert (tables.read("a").count(), tables.read("b").count(), tables.read("a", "b").count()) == (5, 4, 9)
    with pytest.raises(FileExistsError):  # begun before the second was published
        stopped.publish()
    assert tables.open_views() == ["a", "b"]
    assert spark.sql("select count(*) from a").first()[0] == 5


def test_parts_without_rows_go(spark):
    tables = PublishedTables(spark, run_dir(spark, "published"))
    refresh = tables.refresh()
    refresh.write_parts(spark.range(9).selectExpr("id", "id % 3 as part"), "part", [])
    refresh.publish()
    refresh = tables.refresh()
    refresh.write_parts(spark.range(2).selectExpr("id + 100 as id", "1 as part"), "part", [0, 1])
    refresh.publish()
    assert sorted(tables.folders()) == ["part=1", "part=2"]
    assert values(tables.read("part=1", "part=2")) == [2, 5, 8, 100, 101]


def test_clean_views_are_replaced(spark):
    folder = run_dir(spark, "views")
    counts = publish_clean_views({"shown": spark.range(3), "empty": spark.range(0)}, folder)
    assert {tuple(r) for r in counts.collect()} == {("shown", 3), ("empty", 0)}
    publish_clean_views({"shown": spark.range(7)}, folder)
    assert spark.table("shown").count() == 7


def test_changes_count_repeats_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    after = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (4, "y")], "a int, b string")
    assert tuple(changed_rows(before, after, "t").first()) == ("t", 4, 4, 2, 2)
    assert tuple(changed_rows(before.limit(0), before.limit(0), "t").first()) == ("t", 0, 0, 0, 0)


def test_second_build_replaces_the_first(spark, data_dir):
    feeds, folder = os.path.join(data_dir, "sf0.001"), run_dir(spark, "marts")
    first = sorted(map(str, build_marts(spark, feeds, folder).collect()))
    again = sorted(map(str, build_marts(spark, feeds, folder).collect()))
    tables = PublishedTables(spark, folder)
    assert first == again and tables.version() == 2 and {*MARTS} < {*tables.folders()}
    fact = SupplyChain(spark, feeds).fact_sales
    assert tuple(changed_rows(tables.read("fact_sales"), fact, "f").first())[3:] == (0, 0)


def test_newest_load_is_reported(spark, data_dir):
    feeds, folder = os.path.join(data_dir, "sf0.001"), run_dir(spark, "marts")
    report = {r.table_name: r for r in refresh_marts(spark, feeds, folder).collect()}
    assert {*report} == {*MARTS}
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in report.values())
    assert sum(r.rows_added for r in report.values()) > 0
    chain = SupplyChain(spark, feeds)
    for name in ("fact_sales", "recon_lead_times", "dim_product"):
        assert report[name].rows_after == getattr(chain, name).count()


def test_load_is_added_to_clean_rows(spark):
    def line(order, quantity, updated):  # made up for the test
        return {"order_id_raw": order, "order_line_raw": "1", "fulfilled_qty_raw": quantity, "record_updated_at": updated}

    old = [line("A", "1", "2025-01-01"), line("B", "2", "2025-01-03"), line(None, "3", "2025-01-01")]
    new = [line("a ", "4", "2025-01-02"), line("B", "5", "2025-01-02"), line("C", "6", "2025-01-01"), line(None, "7", "2025-01-02")]
    earlier, load, whole = (staging.clean_sales(spark.createDataFrame(rows, feed_schema("raw_sales_orders"))) for rows in (old, new, old + new))
    found = with_load(earlier, load, list(staging.SALES_KEY))
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert values(found.select("fulfilled_qty")) == [2, 4, 6, 7]
