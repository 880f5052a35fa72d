"""Each query that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

import pytest

from ledgerlake.plans import folder_jobs
from tests.comparison import canonical_rows, duckdb_rows, reference_sql, spark_rows

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    root = f"{data_root}/{folder}"
    got = canonical_rows(spark_rows(getattr(folder_jobs, f"{name}_in")(spark, root)))
    want = canonical_rows(duckdb_rows(root, sql))
    assert len(got) == len(want)
    assert got == want
