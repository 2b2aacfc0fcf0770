import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with columns whose names operators also use."""

    def make(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        kinds = "".join(f", {name} string" for name in columns)
        extra = {"node": F.lit(1), "label": F.lit("x"), "digest": F.lit("y"), "n": F.lit(2), "row": F.lit(3)}
        return spark.createDataFrame(rows, f"doc_id long, text string{kinds}").withColumns(extra)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose: ``prose(seed, n)`` gives n words, more or less frequent."""
    import random

    def write(seed, n, prefix=""):
        rng = random.Random(seed)
        return " ".join(f"{prefix}{'abcdefgh'[rng.randrange(8)]}{int(rng.paretovariate(0.7)) % 900}" for _ in range(n))

    return write
