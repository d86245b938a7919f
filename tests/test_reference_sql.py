import pytest

from tests.conftest import canon, data_dir, duck
from wardline.jobs import receiver, reports
from wardline.plans.sql_catalog import reference_sql

JOBS = {name: getattr(reports, name, None) or getattr(receiver, name, None) for name in reference_sql()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    got = JOBS[name](spark, folder).collect()
    exp = duck(folder).sql(reference_sql()[name]).fetchall()
    assert canon(got) == canon(exp)
