"""Lineup repair shuffles plays, not the many lineup candidate rows derived from each play."""

import re

from courtside.plans.catalog import QUERIES


def test_lineup_candidates_are_resolved_within_game_partition(spark, data_root, capsys):
    QUERIES["lineup_repair"](spark, f"{data_root}/sf0.001").explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", capsys.readouterr().out
    )
    assert shuffle_keys and not [
        key for key in shuffle_keys if "team" in key and "moment" in key
    ]
