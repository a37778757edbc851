"""League sums taken straight from the plays agree with those of all players."""

import pytest

from ballpark.plans import facts, league
from ballpark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_season_sums_match_player_sums(spark, folder, request):
    plays = read_table(spark, request.getfixturevalue(folder), "plays")
    by_season, by_player = (sorted(league.season_sums(f(plays)).collect()) for f in (facts.season_facts, facts.player_facts))
    assert by_season == by_player and by_season
    for kind in ("sb", "cs"):
        a, b = (sorted(facts.steal_season_totals(f(plays, batting=False), kind).collect(), key=str)
                for f in (facts.season_facts, facts.player_facts))
        assert a == b and a


def test_season_totals_shuffle_only_season_rows(spark, sf01):
    plan = facts.stolen_base_season_totals(read_table(spark, sf01, "plays"))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "batterid" not in plan
