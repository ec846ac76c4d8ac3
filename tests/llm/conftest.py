import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (doc_id, text) pairs."""

    def make(*rows):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        rows = [(i, text, "en", "made-up", len(text or "")) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture()
def folder_of(tmp_path):
    """Store tables as Parquet files in a new folder and return its path."""

    def store(**tables):
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return store
