"""Tests for the similarity join on names with heavily overlapping text."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from lockstep.operators import similarity
from tests.support import values


@pytest.mark.parametrize("tile_side", [8192, 16])
def test_finds_each_similar_pair_once_without_shuffling_pairs(
    spark, monkeypatch, stored_steps, plan_of, tile_side
):
    # Synthetic account names, above and below the length threshold for using single trigrams as signatures.
    rng, names = Random(5), set()
    for _ in range(120):
        holder = "".join(rng.choices("BDKAO", k=4))
        accounts = ", ".join(
            f"{holder} ACCOUNT {number}" for number in range(rng.randrange(8, 32))
        )
        names.add(f"{holder} TRUST, AS CUSTODIAN FOR {accounts}")
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
    }
    scored_pairs = [
        (
            name_a,
            name_b,
            len(trigrams[name_a] & trigrams[name_b])
            / len(trigrams[name_a] | trigrams[name_b]),
        )
        for name_a, name_b in combinations(sorted(names), 2)
    ]
    monkeypatch.setattr(similarity, "_TILE_SIDE", tile_side, raising=False)
    pairs_df = similarity.find_similar_names(
        spark.createDataFrame(pa.table({"name": sorted(names)}))
    )
    assert values(pairs_df, "name_a", "name_b", "similarity") == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]
    assert not re.search(
        "Exchange.*name_a", "".join(map(plan_of, [*stored_steps, pairs_df]))
    )
