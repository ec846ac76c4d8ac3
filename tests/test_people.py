import pytest

from farebox.operators.loads import History, VersionedTable
from farebox.plans import people
from tests.duckdb_compare import assert_matches, rows_equal, spark_rows


@pytest.mark.parametrize("name", ["load_replace", "load_append", "load_merge", "load_history"])
def test_load_matches_reference_sql(spark, sf01, name):
    assert_matches(getattr(people, name)(spark, sf01), sf01, name)


@pytest.mark.parametrize("name", ["load_replace", "load_append", "load_merge", "load_history"])
def test_load_on_odd_rows(spark, odd, name):
    assert_matches(getattr(people, name)(spark, odd), odd, name)


def _batch1(spark):
    rows = [(i, f"Person_{i}", 25 + i, "City_A") for i in range(1, 6)]
    return spark.createDataFrame(rows, "ID long, Name string, Age long, City string")


def _batch2(spark):
    rows = [(i, f"Person_{i}", 30 + i, "City_B", f"Job_{i}") for i in range(3, 9)]
    return spark.createDataFrame(rows, "ID long, Name string, Age long, City string, Occupation string")


def test_append_and_merge_known_sums(spark, scratch):
    from pyspark.sql import functions as F

    t = VersionedTable(spark, f"{scratch}/a")
    t.replace(_batch1(spark))
    assert t.read().agg(F.sum("Age")).first()[0] == 140
    t.append(_batch2(spark))
    assert t.read().count() == 11 and t.read().agg(F.sum("Age")).first()[0] == 353

    m = VersionedTable(spark, f"{scratch}/m")
    m.replace(_batch1(spark))
    m.merge(_batch2(spark), "ID", [F.col("Name").desc()])
    got = m.read()
    assert got.count() == 8 and got.agg(F.sum("Age")).first()[0] == 266
    assert got.filter("ID = 3").first()["Age"] == 33


def test_merge_rejects_null_keys_and_null_overwrites(spark, scratch):
    from pyspark.sql import functions as F

    t = VersionedTable(spark, f"{scratch}/n")
    t.replace(spark.createDataFrame([(1, "a", "x")], "ID long, Name string, Occupation string"))
    incoming = spark.createDataFrame([(None, "b", "y"), (1, "c", None)], "ID long, Name string, Occupation string")
    t.merge(incoming, "ID", [F.col("Name").desc()])
    ok, why = rows_equal(spark_rows(t.read().select("ID", "Name", "Occupation")), [(1, "c", None)])
    assert ok, why


def test_append_keeps_earlier_files_and_merge_publishes_new_versions(spark, scratch):
    import os

    from pyspark.sql import functions as F

    root = f"{scratch}/v"
    t = VersionedTable(spark, root)
    t.replace(_batch1(spark))
    first = sorted(f for f in os.listdir(f"{root}/version=000001") if f.endswith(".parquet"))
    t.append(_batch2(spark))
    after = sorted(f for f in os.listdir(f"{root}/version=000001") if f.endswith(".parquet"))
    assert set(first) < set(after)
    t.merge(_batch2(spark), "ID", [F.col("Name").desc()])
    assert t.current_version() == 2 and os.path.isdir(f"{root}/version=000002")
    assert VersionedTable(spark, root).current_version() == 2


PEOPLE = "ID long, Name string, Age long, load_id long, updated_at long"


def _history(spark, root, rows):
    """A history of made-up people; the record updated last counts."""
    from pyspark.sql import functions as F

    history, order = History(spark, root, "ID", ["Name", "Age"]), [F.col("updated_at").desc()]
    frame = lambda loads: spark.createDataFrame([r for r in rows if r[3] in loads], PEOPLE)
    return history, order, frame


def test_versions_chain_across_loads(spark, scratch):
    rows = [
        (1, "Ana", 30, 1, 1), (1, "Ana", 31, 1, 2),  # the later record of a load counts
        (1, "Ana", 31, 2, 3),  # nothing new
        (1, "ana", 31, 3, 4), (1, "Ana", 31, 4, 5),  # case counts; values may return
        (2, None, None, 2, 1), (2, None, None, 4, 1),  # NULL equals NULL
        (None, "Nobody", 1, 1, 1),
    ]
    history, order, frame = _history(spark, f"{scratch}/h", rows)
    history.create(frame({1, 2, 3}), "load_id", order)
    want = [(1, 1, "Ana", 31, 1, 3), (1, 2, "ana", 31, 3, None), (2, 1, None, None, 2, None)]
    assert sorted(map(tuple, history.read().collect())) == want
    for _ in range(2):  # applying the last load again changes nothing
        history.extend(frame({4}), 4, order)
        assert sorted(map(tuple, history.read().collect())) == [want[0], (1, 2, "ana", 31, 3, 4), (1, 3, "Ana", 31, 4, None), want[2]]
    with pytest.raises(ValueError, match="older"):
        history.extend(frame({2}), 2, order)


def test_extending_leaves_earlier_files_alone(spark, scratch):
    history, order, frame = _history(spark, f"{scratch}/h", [(1, "Ana", 30, 1, 1), (1, "Ana", 31, 2, 1)])
    history.create(frame({1}), "load_id", order)
    before = set(history.read().inputFiles())
    history.extend(frame({2}), 2, order)
    assert before < set(history.read().inputFiles())
