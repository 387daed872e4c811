"""Analysis jobs against reference SQL on the given tables, the odd ones included."""

from __future__ import annotations

import pytest

from arenaflow.plans import analysis
from tests.conftest import assert_same

JOBS = {
    "player_seasons": (analysis.player_seasons_job, analysis.PLAYER_SEASONS_SQL),
    "match_gaps": (analysis.match_gaps_job, analysis.MATCH_GAPS_SQL),
    "match_features": (analysis.match_features_job, analysis.MATCH_FEATURES_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, odd, name):
    job, sql = JOBS[name]
    for folder in (sf001, odd):
        result = job(spark, folder)
        assert_same(result, folder, sql)
        assert result.count() > 0
