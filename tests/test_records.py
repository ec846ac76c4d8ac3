import random

from farebox.plans.records import load_records, records_scan

# Made-up payloads, some of them deliberately malformed.
GOOD = [
    '{"n": 1, "d": 1.0, "s": "x, NaN", "b": true, "o": {"k": [1, 2]}, "only null": null, "mix": 1}',
    '{"n": -5, "d": NaN, "s": "say \\"NaN\\"", "b": false, "o": null, "mix": "one", "N": "upper"}',
    ' {"n": null, "d": 3, "big": 12345678901234567890, "e": 1e3}',
    "{}",
]
BAD = ['{"n": 1, "n": 2}', '{"n": 1} {"n": 2}', '{"n": 1}, {"n": 2}', '{"n": 1', "[1]", "7", "null", "", "NaN", '{"n": Nan}']


def _messages(spark, texts):
    rows = [(0, i, text if isinstance(text, bytes) else text.encode()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_fields_types_and_malformed_records(spark, scratch):
    texts = [*GOOD, *BAD, b'{"n": "\xff"}']
    want = {
        "n": ("bigint", 3, 1), "d": ("double", 3, 1), "s": ("string", 2, 0), "b": ("boolean", 2, 0), "o": ("string", 2, 1),
        "only null": ("string", 1, 1), "mix": ("string", 2, 0), "N": ("string", 1, 0), "big": ("double", 1, 0), "e": ("double", 1, 0),
    }
    for run in range(2):  # in any order
        found = load_records(_messages(spark, texts), f"{scratch}/{run}/table", f"{scratch}/{run}/bad").collect()
        assert {r.field: tuple(r)[1:4] for r in found} == want
        assert {tuple(r)[4:] for r in found} == {(4, 11)}
        random.Random(1).shuffle(texts)
    table = spark.read.parquet(f"{scratch}/0/table")
    types = dict(table.dtypes)
    assert table.count() == 4 and types["d"] == "double" and types["N"] == "string" and len(types) == len(want)
    row = table.filter("b").first()
    assert (row["d"], row["s"], row["o"], row["mix"]) == (1.0, "x, NaN", '{"k":[1,2]}', "1")
    assert spark.read.parquet(f"{scratch}/0/bad").count() == 11


def test_without_good_records(spark, scratch):
    assert load_records(_messages(spark, ["x"]), f"{scratch}/table", f"{scratch}/bad").count() == 0


def test_trip_messages(spark, sf01):
    found = {r.field: r for r in records_scan(spark, sf01).collect()}
    total = spark.read.parquet(f"{sf01}/trip_messages.parquet").count()
    assert all(r.good_records + r.malformed_records == total and r.malformed_records > 0 for r in found.values())
    assert found["PULocationID"].type == "bigint" and found["lpep_pickup_datetime"].type == "string"
    assert found["passenger_count"].type == "double" and found["passenger_count"].nulls > 0
