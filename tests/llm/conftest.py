import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark: SparkSession):
    """Make documents from texts or (doc_id, text) pairs."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en" if i is None or i % 2 else "de", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA
        ).repartition(3)

    return make


def words(start: int, n: int) -> str:
    """Text made up for a test: ``n`` different words."""
    return " ".join(f"w{i}" for i in range(start, start + n))


#: Texts that any operator has to bear: none, empty, only spaces, no letters, repeated, very long.
ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "123 !!"), (5, "one"), (5, "one"), (None, "no key at all"), (6, words(0, 30_000))]
