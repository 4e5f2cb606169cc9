"""Day-partitioned layers, catalog tables and the CSV drop reader."""

import datetime as dt
import itertools
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from fixture import orders_df, restaurants_df
from ordermart import schemas
from ordermart.operators.enrich import enrich_orders
from ordermart.operators.metrics import restaurant_day
from ordermart.plans import refresh
from ordermart.plans.storage import read_by_day, register_by_day, sync_partitions, write_by_day
from ordermart.sources import read_csv_drops, read_orders


def _gold(spark):
    return restaurant_day(enrich_orders(orders_df(spark), restaurants_df(spark)))


def test_replace_table_drops_other_days_and_replace_days_keeps_them(spark):
    gold = _gold(spark)
    one_day = gold.where(F.col("dt") == dt.date(2026, 4, 2))
    whole = tempfile.mkdtemp(prefix="gold-table-")
    write_by_day(gold, whole)
    write_by_day(one_day, whole, replace="table")
    assert {r["dt"] for r in read_by_day(spark, whole, schemas.GOLD).collect()} == {dt.date(2026, 4, 2)}
    days = tempfile.mkdtemp(prefix="gold-days-")
    write_by_day(gold, days)
    write_by_day(one_day, days, replace="days")
    back = read_by_day(spark, days, schemas.GOLD)
    assert {r["dt"] for r in back.collect()} == {dt.date(2026, 4, 1), dt.date(2026, 4, 2), None}
    assert back.columns == schemas.GOLD.fieldNames()


def test_empty_layer_reads_with_its_schema(spark):
    path = tempfile.mkdtemp(prefix="gold-empty-")
    write_by_day(_gold(spark).where(F.lit(False)), path)
    back = read_by_day(spark, path, schemas.GOLD)
    assert back.count() == 0 and back.columns == schemas.GOLD.fieldNames()


def test_catalog_table_reads_empty_until_synchronised(spark):
    path = tempfile.mkdtemp(prefix="gold-cat-")
    table = f"t_{uuid.uuid4().hex[:8]}"
    qualified = register_by_day(spark, "checks_db", table, path, schemas.GOLD)
    assert spark.table(qualified).count() == 0
    write_by_day(_gold(spark), path)
    assert spark.table(qualified).count() == 0
    sync_partitions(spark, qualified)
    assert spark.table(qualified).count() == 10
    register_by_day(spark, "checks_db", table, path, schemas.GOLD)
    assert spark.table(qualified).count() == 10
    assert spark.table(qualified).where(F.col("dt").isNull()).count() == 1
    write_by_day(_gold(spark).where(F.col("dt").isNotNull()), path)
    sync_partitions(spark, qualified)
    assert spark.table(qualified).count() == 9


def test_orders_are_bound_by_name_and_bad_text_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="orders-text-")
    # Made-up rows in shuffled column order, with text values and an unknown column.
    rows = [("x1", "junk", "2026-04-01 10:00:00.5", "7", "DELIVERED", "12.50", "true", "Pune", "2-4-2026",
             "2026-04-02 01:00:00", None, "CARD", None),
            ("x2", "8", "2026-04-01 11:00:00", "8", "DELIVERED", "oops", "Y", "Pune", "2-4-2026",
             "2026-04-02 01:00:00", "2026-04-01 11:30:00", "CASH", "ring twice")]
    cols = ["extra", "order_id", "order_ts", "restaurant_id", "status", "order_value",
            "late_delivery", "city", "batch_dt", "ingested_at", "delivered_ts", "payment_method", "notes"]
    spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols)).write.parquet(f"{folder}/t")
    df = read_orders(spark, f"{folder}/t")
    assert df.columns == schemas.ORDERS.fieldNames() + ["extra"]
    got = {r["extra"]: r for r in df.collect()}
    assert got["x1"]["order_id"] is None and got["x1"]["late_delivery"] == 1
    assert got["x1"]["order_ts"] == dt.datetime(2026, 4, 1, 10, 0, 0, 500000)
    assert got["x2"]["order_value"] is None and got["x2"]["late_delivery"] is None
    assert got["x2"]["restaurant_id"] == 8


def test_csv_drops_bind_each_files_header(spark):
    root = tempfile.mkdtemp(prefix="csv-drops-")
    header_a = "order_id,status,order_ts,notes,restaurant_id,batch_dt"
    header_b = "batch_dt,notes,restaurant_id,order_ts,order_id,status"
    os.makedirs(f"{root}/dt=1-4-2026")
    os.makedirs(f"{root}/dt=2-4-2026")
    # Made-up drop files: quoted commas, quotes and a line break inside notes.
    with open(f"{root}/dt=1-4-2026/part.csv", "w") as fh:
        fh.write(header_a + "\n")
        fh.write('1,DELIVERED,2026-04-01 10:00:00.123456,"left, then ""right""",7,1-4-2026\n')
        fh.write("2,CANCELLED,not a time,,8,1-4-2026\n")
    with open(f"{root}/dt=2-4-2026/part.csv", "w") as fh:
        fh.write(header_b + "\n")
        fh.write('2-4-2026,"line one\nline two",9,2026-04-02 09:30:00,3,PLACED\n')
    df = read_csv_drops(spark, f"{root}/*")
    got = {r["order_id"]: r for r in df.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["notes"] == 'left, then "right"' and got[1]["restaurant_id"] == 7
    assert got[1]["order_ts"] == dt.datetime(2026, 4, 1, 10, 0, 0, 123456)
    assert got[2]["order_ts"] is None and got[2]["status"] == "CANCELLED"
    assert got[3]["notes"] == "line one\nline two" and got[3]["batch_dt"] == "2-4-2026"
    assert got[3]["restaurant_id"] == 9 and got[3]["status"] == "PLACED"
    assert "dt" not in df.columns


def test_csv_files_with_many_column_orders_are_read_in_one_scan(spark, tmp_path):
    # Made-up drop files, each with its columns in another order.
    for i, cols in enumerate(itertools.permutations(["order_id", "City", "status"])):
        values = {"order_id": str(i), "City": f"town {i}", "status": "PLACED"}
        names = [c.lower() if i % 2 else c for c in cols]
        (tmp_path / f"{i} %.csv").write_text(f"{','.join(names)}\n{','.join(values[c] for c in cols)}\n")
    df = read_csv_drops(spark, str(tmp_path))
    assert {(r.order_id, r.city, r.status) for r in df.collect()} == {(i, f"town {i}", "PLACED") for i in range(6)}
    assert df._jdf.queryExecution().optimizedPlan().toString().count("csv") == 1


def test_csv_files_together_keep_their_own_column_order_and_all_columns(spark):
    from ordermart.sources import read_restaurants
    root = tempfile.mkdtemp(prefix="csv-orders-")
    # Made-up feed files: the declared columns come after 23 others, and in another order in the second file.
    many = ",".join(f"x{i}" for i in range(23))
    with open(f"{root}/a.csv", "w") as fh:
        fh.write(f"{many},order_id,city\n{',' * 22},1,Pune\n")
    with open(f"{root}/b 1.csv", "w") as fh:
        fh.write("city,order_id,x0\nDelhi,2,more\n")
    open(f"{root}/empty.csv", "w").close()
    orders = read_orders(spark, [f"{root}/a.csv", root + "/b*.csv", f"{root}/empty.csv"], fmt="csv")
    assert {(r.order_id, r.city, r.x0) for r in orders.collect()} == {(1, "Pune", None), (2, "Delhi", "more")}
    assert "x22" in orders.columns
    assert {(r.order_id, r.city) for r in read_csv_drops(spark, root).collect()} == {(1, "Pune"), (2, "Delhi")}
    for name, text in (("r1", "restaurant_id,name,cuisine\n1,Wok Way,Thai\n"), ("r2", "restaurant_id,cuisine,name\n2,Indian,Spice Hut\n")):
        with open(f"{root}/{name}.csv", "w") as fh:
            fh.write(text)
    names = read_restaurants(spark, [f"{root}/r1.csv", f"{root}/r2.csv"], fmt="csv")
    assert {(r.name, r.cuisine) for r in names.collect()} == {("Wok Way", "Thai"), ("Spice Hut", "Indian")}
    assert read_orders(spark, f"{root}/empty.csv", fmt="csv").count() == 0


def test_csv_feeds_read_by_header_with_or_without_inference(spark):
    root = tempfile.mkdtemp(prefix="csv-feed-")
    # Made-up restaurant rows with columns in an unusual order and an extra column.
    with open(f"{root}/restaurants.csv", "w") as fh:
        fh.write("cuisine,name,restaurant_id,extra\n")
        fh.write("Indian, Spice Hut ,1,x\n")
        fh.write(",Wok Way,2,y\n")
        fh.write("Thai,Bad Id,R3,z\n")
    from ordermart.sources import read_restaurants
    for infer in (False, True):
        df = read_restaurants(spark, f"{root}/restaurants.csv", fmt="csv", infer=infer)
        assert df.columns == schemas.RESTAURANTS.fieldNames() + ["extra"]
        rows = {r["extra"]: r for r in df.collect()}
        assert rows["x"]["restaurant_id"] == 1 and rows["x"]["name"] == " Spice Hut "
        assert rows["y"]["cuisine"] is None and rows["z"]["restaurant_id"] is None


def test_validation_writes_clean_and_quarantine_tables(spark, data_root):
    from ordermart.plans.audits import validate_feed
    feeds_dir = os.path.join(data_root, "odd")
    from ordermart.sources.feeds import load_feeds
    feeds = load_feeds(spark, feeds_dir)
    path = tempfile.mkdtemp(prefix="validated-")
    written = validate_feed(spark, feeds.orders, feeds.restaurants, path)
    clean = spark.read.parquet(f"{path}/clean")
    assert clean.columns == feeds.orders.columns
    assert clean.count() == written.where("valid").count()
    assert written.where("not valid and size(reasons) = 0").count() == 0
    assert written.count() == feeds.orders.count()
    nothing = validate_feed(spark, feeds.orders.limit(0), feeds.restaurants, tempfile.mkdtemp(prefix="validated-"))
    assert nothing.columns == written.columns and nothing.count() == 0


def test_monitoring_table_keeps_other_drops(spark, data_root, tmp_path):
    from ordermart.plans.audits import drop_quality_metrics
    path = str(tmp_path / "monitoring")
    first = drop_quality_metrics(spark, os.path.join(data_root, "sf0.001"), path)
    schema, other = first.schema, first.limit(1).collect()[0].asDict() | {"batch_dt": "1-1-2020"}
    expected = first.count() + 1
    (spark.createDataFrame([tuple(other[c] for c in schema.fieldNames())], schema)
     .write.mode("append").partitionBy("batch_dt").parquet(path))
    again = drop_quality_metrics(spark, os.path.join(data_root, "sf0.001"), path)
    assert again.count() == again.select("batch_dt").distinct().count() == expected


def test_dated_input_folder_does_not_supply_the_day(spark):
    root = tempfile.mkdtemp(prefix="dated-")
    orders_df(spark).write.parquet(f"{root}/dt=2-4-2026")
    orders = read_orders(spark, root)
    assert "dt" in orders.columns
    silver = enrich_orders(orders, restaurants_df(spark))
    assert silver.columns.count("dt") == 1 and silver.columns[-3] == "dt"
    days = {r["order_id"]: r["dt"] for r in silver.collect()}
    assert days[5] == dt.date(2026, 4, 1) and days[14] is None


def test_refresh_reraises_instead_of_reporting_success(spark):
    import pytest
    from ordermart.plans.refresh import refresh
    root = tempfile.mkdtemp(prefix="refresh-missing-")
    with pytest.raises(Exception):
        refresh(spark, f"{root}/no_orders", f"{root}/no_restaurants", f"{root}/silver", f"{root}/gold")
    assert not os.path.exists(f"{root}/gold")


def test_orders_move_to_their_day_before_they_get_the_restaurant_columns(spark, tmp_path, monkeypatch):
    plans = []

    def write(df, path, replace="table", rebalance=False, day="dt"):
        plans.append((df.hint("rebalance", day) if rebalance else df)._jdf.queryExecution().optimizedPlan().toString())
        write_by_day(df, path, replace, rebalance, day)

    monkeypatch.setattr(refresh, "write_by_day", write)
    assert refresh.build_silver(orders_df(spark), restaurants_df(spark), str(tmp_path / "silver")).rows == 15
    assert plans[0].count("RebalancePartitions") == 1
    assert plans[0].index("Join LeftOuter") < plans[0].index("RebalancePartitions")
