"""Every job that has reference SQL returns the same rows as DuckDB does."""

import pytest

from cadence import jobs
from tests.compare import SQL_DIR, diff, duck_rows, spark_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf_small", "sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, name, scale, request):
    source = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, source)
    cols, expected = duck_rows((SQL_DIR / f"{name}.sql").read_text(), source)
    assert df.columns == cols
    got = spark_rows(df)
    missing, extra = diff(expected, got)
    assert not missing and not extra, f"missing={missing} extra={extra}"
