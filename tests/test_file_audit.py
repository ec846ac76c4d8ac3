import os

import pytest

from farebox.plans.file_audit import audit_files, monthly_file_audit


@pytest.fixture()
def audit(spark):
    def run(**files):
        rows = [(f"{name}.csv", i, line) for name, lines in files.items() for i, line in enumerate(lines, 1) if line is not None]
        found = audit_files(spark.createDataFrame(rows, "source_file string, line_number long, line string"))
        return {r.source_file[:-4]: tuple(r)[1:] for r in found.collect()}

    return run


def test_whole_table(spark, sf01):
    found = {r.source_file: r for r in monthly_file_audit(spark, sf01).collect()}
    january = next(r for name, r in found.items() if name.startswith("green_tripdata_2019-01"))
    assert january.missing_columns == "congestion_surcharge" and not january.reordered
    for name, r in found.items():
        assert r.reordered == name.startswith("green_tripdata_2020") and r.extra_columns == ""
        late = name >= "green_tripdata_2020-07" if name.startswith("green") else "_2020-" in name
        assert (r.decimal_integer_records > 0) == late, name
    assert sum(r.misfit_records for r in found.values()) > 0
