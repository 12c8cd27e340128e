"""Every analysis with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest
from compare import duck_connection, mismatches

from tallyspark import jobs
from tallyspark.plans.reference_sql import reference_sql, reference_sql_names

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck_connection(f"{data_root}/{name}") for name in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, connections, scratch_dir, name, dataset):
    base = f"{data_root}/{dataset}"
    job = getattr(jobs, name)
    kwargs = {"out_dir": scratch_dir} if "out_dir" in job.__code__.co_varnames else {}
    result = job(spark, base, **kwargs)
    expected = connections[dataset].execute(reference_sql(name))
    assert result.columns == [c[0] for c in expected.description]
    diff = mismatches([tuple(r) for r in result.collect()], expected.fetchall())
    assert not diff, "\n".join(diff)
