import os
import tempfile

import duckdb
import pandas as pd
import pytest

from riverbed.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
TABLES = ["log_lines", "review_messages", "profile_cells", "post_messages", "text_lines",
          "tracked_terms", "profile_changes"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("riverbed-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.checkpoint.dir": tempfile.mkdtemp(prefix="riverbed-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{SF}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(col) or str(col.dtype) == "Int64":  # integers with nulls may be either
            out[c] = col.astype("float64").round(9).astype(str)
        else:
            out[c] = col.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v))
                             else (bytes(v).hex() if isinstance(v, (bytes, bytearray, memoryview))
                                   else str(v)))
    return out.fillna("<null>").sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, comparing columns by name."""
    assert list(actual.columns) == list(expected.columns)
    a, e = _normalise(actual), _normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    mismatch = (a != e).any(axis=1)
    assert not mismatch.any(), f"first differing rows:\n{a[mismatch].head()}\n{e[mismatch].head()}"
