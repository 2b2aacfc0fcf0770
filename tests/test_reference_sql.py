"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from logrewind.plans import archive_jobs, replay_jobs
from logrewind.plans.reference_sql import names, reference_sql


def _job(name):
    return getattr(archive_jobs, name, None) or getattr(replay_jobs, name)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    def cell(v):
        if v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v)):
            return None
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v).hex()
        if hasattr(v, "year"):
            t = pd.Timestamp(v)
            return str(t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t)
        if isinstance(v, float) and v.is_integer():
            return str(int(v))
        return str(v)

    out = df.astype(object).apply(lambda col: col.map(cell))
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{f[:-8]}\" AS SELECT * FROM read_parquet('{tables}/{f}')")
    expected = con.execute(reference_sql(name)).fetchdf()
    got = _job(name)(spark, tables).toPandas()
    assert sorted(got.columns) == sorted(expected.columns)
    got = got[list(expected.columns)]
    pd.testing.assert_frame_equal(_norm(got), _norm(expected))
