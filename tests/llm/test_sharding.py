from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrina.llm.sharding import Shard, even_tree, place, shard_rows, with_added_shards


@pytest.mark.parametrize("start", [1, 15, 16])
def test_every_added_shard_takes_rows_only_into_itself(spark, start):
    trees = [with_added_shards(even_tree(start), added) for added in range(4)]
    rows = spark.range(8000).select(*[place(F.col("id"), tree).alias(f"t{n}") for n, tree in enumerate(trees)]).collect()
    for added in range(1, 4):
        new = start + added - 1
        taken = [r for r in rows if r[added] != r[added - 1]]
        assert taken and all(r[added] == new for r in taken)


def test_even_shards_hold_about_as_many_rows(spark):
    sizes = Counter(r.shard for r in spark.range(8000).select(place(F.col("id"), with_added_shards(even_tree(16))).alias("shard")).collect())
    assert len(sizes) == 17 and min(sizes.values()) > 350 and max(sizes.values()) < 600


def test_drained_racks_and_regions_get_nothing(spark):
    tree = [Shard(0, "north", "n1", 0), Shard(1, "north", "n1", 0), Shard(2, "north", "n2"), Shard(3, "south", "s1", 0), Shard(4, "west", "w1")]
    assert {r.shard for r in spark.range(200).select(place(F.col("id"), tree).alias("shard")).collect()} == {2, 4}
    with pytest.raises(ValueError):
        place(F.col("id"), tree[:2])


def test_weights_move_rows_within_their_subtree_only(spark):
    def tree(weight):
        return [Shard(0, "north", "n1", weight), Shard(1, "north", "n1", 4 - weight), Shard(2, "north", "n2", 2),
                Shard(3, "south", "s1", 3), Shard(4, "south", "s1", 0)]
    rows = spark.range(6000).select(place(F.col("id"), tree(1)).alias("a"), place(F.col("id"), tree(3)).alias("b")).collect()
    assert all(r.a == r.b or {r.a, r.b} <= {0, 1} for r in rows)
    assert 550 < sum(r.a == 0 for r in rows) < 790 and not any(r.a == 4 for r in rows)


def test_slots_have_no_gaps(odd_docs, no_docs):
    rows = shard_rows(odd_docs, "doc_id", even_tree(3), with_added_shards(even_tree(3))).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 9 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id == 4}) == 1
    assert shard_rows(no_docs, "doc_id", even_tree(3), with_added_shards(even_tree(3))).collect() == []
