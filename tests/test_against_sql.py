"""Each job with an SQL statement of its result gives the same rows (as a multiset) as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from starhouse import jobs, schemas
from tests.compare import diff

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
LOAD_DATE = "2024-01-15"
TABLES = schemas.BRONZE_FEEDS + schemas.LOOKUPS


def _duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, sf001, odd):
    root = sf001 if request.param == "sf0.01" else odd
    return root, _duck(root)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, dataset, name):
    root, con = dataset
    statement = (SQL_DIR / f"{name}.sql").read_text()
    cursor = con.execute(statement)
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    dated = {"as_of": LOAD_DATE} if LOAD_DATE in statement else {}
    df = getattr(jobs, name)(spark, root, **dated)
    assert df.columns == expected_columns
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows vs {len(expected)}"
    problem = diff(actual, expected)
    assert not problem, f"{name}: {problem}"
