import pytest


@pytest.fixture(scope="session")
def documents(spark, smallest):
    return spark.read.parquet(f"{smallest}/documents.parquet")


@pytest.fixture(scope="session")
def made_documents(spark):
    """Builds a documents table from (doc_id, text) pairs or (doc_id, text, source, lang) rows."""

    def build(rows, extra=False):
        rows = [(*row, *(None,) * (4 - len(row))) for row in rows]
        table = spark.createDataFrame(
            [(i, text, lang, source, len(text or "")) for i, text, source, lang in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        )
        if extra:  # columns whose names the operators use for their own steps
            clashing = ("row", "id", "fingerprint", "component", "members", "first", "size", "shard")
            table = table.selectExpr("*", *(f"'x' AS {name}" for name in clashing))
        return table

    return build
