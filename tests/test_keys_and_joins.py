import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.baskets import items_together
from starloom.operators.joins import left_lookup, missing_keys, salted_left_join
from starloom.operators.keys import add_surrogate_key
from starloom.operators.quality import repeated_rows
from starloom.plans import deliveries, gold


def test_surrogate_key_is_dense_and_ordered(spark):
    rows = [(i % 37, f"n{i}" if i % 5 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    for parts in (1, 3, 16):
        keyed = add_surrogate_key(df, "k", order, partitions=parts)
        assert keyed.columns[0] == "k"
        assert keyed.select("k", "a", "b", "c").exceptAll(expected.select("k", "a", "b", "c")).count() == 0
        assert sorted(r.k for r in keyed.collect()) == list(range(1, 501))


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert add_surrogate_key(df, "k", [F.col("a")]).count() == 0


def skewed(spark):
    # One hot key holds a third of the rows, plus NULL keys and keys without a match.
    rows = [(1, i) for i in range(300)] + [(None, i) for i in range(100)] + [(k, k) for k in range(2, 600)]
    big = spark.createDataFrame(rows, "key int, v int")
    lookup = spark.createDataFrame([(k, f"L{k}") for k in range(1, 400)] + [(7, "L7b")], "lk int, label string")
    return big, lookup


def test_salted_join_equals_plain_left_join(spark):
    big, lookup = skewed(spark)
    expected = big.join(lookup, big.key == lookup.lk, "left").drop("lk")
    salted = salted_left_join(big, lookup, "key", "lk", partitions=8)
    assert salted.count() == expected.count() == 999  # 998 rows, key 7 matches twice
    assert salted.exceptAll(expected).count() == 0 and expected.exceptAll(salted).count() == 0


def test_hot_keys_are_found_and_counted(spark):
    from starloom.operators.joins import hot_keys

    big, _ = skewed(spark)
    hot, total = hot_keys(big, "key")
    assert hot == [(1, 300)] and total == 998


def test_left_lookup_paths_agree(spark):
    big, lookup = skewed(spark)
    broadcast = left_lookup(big, lookup, "key", "lk")
    shuffled = left_lookup(big, lookup, "key", "lk", broadcast_rows=0)
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


@pytest.fixture()
def only_broadcast(spark, monkeypatch):
    """Lookups above ten rows may not be broadcast, and the large side may not be shuffled."""
    def shuffled(*args, **kw):
        raise AssertionError("the large side was shuffled")

    monkeypatch.setattr(joins, "salted_left_join", shuffled)
    spark.conf.set(joins.BROADCAST_ROWS_CONF, "10")
    yield
    spark.conf.unset(joins.BROADCAST_ROWS_CONF)


def test_fact_of_many_customers_is_not_shuffled(spark, only_broadcast):
    ids = [i for i in range(-100, 300) if i % 7]
    customers = spark.createDataFrame(list(zip(ids + [None], range(1, 400))), "customer_id long, customer_key long")
    products = spark.createDataFrame([("A", 1)], "product_number string, product_key long")
    # The sales lines are made up; customer 7 is unknown.
    lines = [("SO1", "A", c, None, None, None, 1, 1, 1) for c in [*ids, 7, None]]
    dates = "sls_order_dt date, sls_ship_dt date, sls_due_dt date"
    sales = spark.createDataFrame(lines, f"sls_ord_num string, sls_prd_key string, sls_cust_id long, {dates}, sls_sales int, sls_quantity int, sls_price int")
    fact = gold.fact_sales(sales, products, customers, 1, len(ids) + 1)
    assert sorted(r.customer_key or 0 for r in fact.collect()) == [0, 0, *range(1, len(ids) + 1)]


def test_packed_lookup_equals_plain_left_join(spark):
    # Repeated ids, keys in no order, and the ends of a block and of the range of numbers.
    pairs = [(k % 150 - 70, (k * 37) % 401) for k in range(401)] + [(63, 1000), (64, 1001), (2**63 - 1, 1002), (-2**63, 1003), (None, 1004)]
    lookup = spark.createDataFrame([(a, b, "even" if b % 2 == 0 else None) for a, b in pairs], "id long, serial long, label string")
    big = spark.createDataFrame([(k,) for k in [*range(-90, 100), 2**63 - 1, -2**63, None, 5, 5]], "key long")
    expected = big.join(lookup, big.key == lookup.id, "left").drop("id")
    for rows in ("0", "2000000"):
        spark.conf.set(joins.BROADCAST_ROWS_CONF, rows)
        for serial in ("serial", None):
            got = joins.left_lookup_ids(big, lookup, "key", "id", serial=serial)
            assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    spark.conf.unset(joins.BROADCAST_ROWS_CONF)


def test_few_intervals_are_not_split_into_months(spark, only_broadcast):
    import datetime as dt

    versions = spark.createDataFrame([("a", 1, dt.date(2000, 1, 1), dt.date(2009, 12, 31)), ("a", 2, dt.date(2010, 1, 1), None)], "vk string, vid int, s date, e date")
    big = spark.createDataFrame([("a", dt.date(y, 6, 1)) for y in range(1999, 2012)] + [("b", dt.date(2000, 6, 1)), (None, None)], "k string, d date")
    got = joins.interval_lookup(big, versions, "k", "d", "vk", "s", "e")
    assert sorted(r.vid or 0 for r in got.collect()) == [0] * 3 + [1] * 10 + [2] * 2


def test_found_keys_are_not_counted(spark):
    child, parent = (spark.createDataFrame([(c,) for c in text], "k string") for text in ("aabbbc", "abd"))
    missing = missing_keys(child, parent, "k", "k")
    assert [tuple(r) for r in missing.collect()] == [("c", 1)]
    assert missing._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_quarantine_of_many_customers_is_not_shuffled(spark, data_dir, scratch, only_broadcast):
    spark.conf.set(joins.BROADCAST_ROWS_CONF, "149")  # as many as there are product versions, but fewer than customers
    assert deliveries.quarantine_sales_lines(spark, f"{data_dir}/sf0.01", root=scratch).count() > 0


def test_left_lookup_with_range_condition(spark):
    big = spark.createDataFrame([(1, 5), (1, 15), (2, 1), (None, 3)], "key int, d int")
    versions = spark.createDataFrame([(1, 0, 9, "a"), (1, 10, None, "b"), (2, 5, None, "c")], "vk int, lo int, hi int, tag string")

    def covers(b, v):
        return (v["lo"] <= b["d"]) & (v["hi"].isNull() | (v["hi"] >= b["d"]))

    for rows in (None, 0):
        kw = {} if rows is None else {"broadcast_rows": rows}
        out = left_lookup(big, versions, "key", "vk", extra=covers, **kw)
        assert sorted((r.key or 0, r.d, r.tag or "") for r in out.collect()) == [(0, 3, ""), (1, 5, "a"), (1, 15, "b"), (2, 1, "")]


def test_missing_keys_skips_null_child_and_null_parent(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "p int")
    got = sorted((r.missing_key, r.rows) for r in missing_keys(child, parent, "k", "p").collect())
    assert got == [(2, 2), (5, 1)]


def test_reports_do_not_depend_on_partition_count(spark, data_dir):
    from starloom.plans.warehouse import SalesWarehouse
    from tests.test_reference_sql import bag

    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        w = SalesWarehouse(spark, f"{data_dir}/odd", "2025-01-01")
        results.append(bag(w.report_customers.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_missing_and_conflict_checks(spark):
    from starloom.operators.quality import repeated_rows, check_missing, source_conflicts

    df = spark.createDataFrame([("n/a", "F"), (None, None), ("Male", "M"), ("Male", "M")], "a string, b string")
    assert check_missing(df, "a").count() == 2
    pairs = {(r.a, r.b): r.rows for r in source_conflicts(df, "a", "b").collect()}
    assert pairs == {("n/a", "F"): 1, (None, None): 1, ("Male", "M"): 2}


def test_interval_lookup_matches_brute_force(spark):
    import datetime as dt

    from starloom.operators.joins import interval_lookup

    day = dt.date(2000, 1, 1)
    versions = []
    for i in range(400):  # one hot key: consecutive weekly versions, plus an empty one each month
        s = day + dt.timedelta(days=7 * i)
        versions.append(("hot", i, s, s + dt.timedelta(days=6)))
        if i % 4 == 0:
            versions.append(("hot", 1000 + i, s, s - dt.timedelta(days=1)))
    versions[-1] = ("hot", 399, versions[-1][2], None)
    versions += [("two", 1, day, dt.date(2003, 6, 30)), ("two", 2, dt.date(2003, 7, 1), None), ("two", 3, day, None)]
    iv = spark.createDataFrame(versions, "vk string, vid int, s date, e date")
    points = [("hot", day + dt.timedelta(days=d)) for d in range(0, 3000, 5)]
    points += [("two", dt.date(2003, 6, 30)), ("two", dt.date(2003, 7, 1)), ("two", None), ("none", day), (None, day)]
    big = spark.createDataFrame(points, "k string, d date")
    got = interval_lookup(big, iv, "k", "d", "vk", "s", "e")
    cond = (big.k == iv.vk) & (iv.s <= big.d) & (iv.e.isNull() | (iv.e >= big.d))
    expected = big.join(iv, cond, "left").drop("vk")
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_only_rows_with_repeated_hash_are_compared(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), ("a", None), ("b", 1), (None, 1)], "s string, n int")
    plans = []
    for most in (10, 0):
        out = repeated_rows(df, most)
        assert {tuple(r) for r in out.collect()} == {("a", 1, 2), ("a", None, 3)}
        plans.append("LeftSemi" in out._jdf.queryExecution().executedPlan().toString())
    assert plans == [True, False]


def test_small_baskets_are_not_looked_up_among_large_ones(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "b")], "o string, i string")
    whole, dealt = (items_together(lines, "o", "i", block_items=n) for n in (100, 2))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, dealt.collect()))
    assert ["_large" in df._jdf.queryExecution().optimizedPlan().toString() for df in (whole, dealt)] == [False, True]
