"""Jobs over the stored tables compared with reference SQL run by DuckDB on the same files."""

import pytest

from arenaflow.plans import integrity
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_seed_parents_matches_reference(spark, request, folder):
    root = request.getfixturevalue(folder)
    stubs = integrity.seed_parents_job(spark, root)
    assert stubs.where("scraped_at IS NULL").count() == 0
    assert_same(stubs.drop("scraped_at"), root, f"SELECT * EXCLUDE (scraped_at) FROM ({integrity.SEED_PARENTS_SQL})")
