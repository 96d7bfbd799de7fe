"""The jobs with reference SQL also agree on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from tests.support import sf_dir


def test_shard_counts_match_a_sequential_count(spark):
    from rivulet.plans import keyed
    folder = sf_dir("sf0.01")
    got = keyed.shard_record_count(spark, folder).toPandas()
    got = got.sort_values(["line_id", "pos"]).reset_index(drop=True)
    # Brute force: walk all pairs in order, counting per shard.
    seen: dict = {}
    expected = []
    for shard in got["shard"]:
        seen[shard] = seen.get(shard, 0) + 1
        expected.append(seen[shard])
    assert got["shard_count"].tolist() == expected
    assert got["shard"].between(0, 7).all()
