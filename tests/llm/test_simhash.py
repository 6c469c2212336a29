import random

from vitrina.llm.components import components
from vitrina.llm.simhash import fingerprint_of, near_duplicates, near_pairs, one_of_each_group


def groups(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_equal_those_found_by_hand(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(draw.randrange(60), draw.randrange(60)) for _ in range(40)] + [(7, 7), (3, 4), (4, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: c for n, c in groups(links, sorted(nodes | {7})).items() if n in nodes}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_every_close_pair_is_found_once(spark):
    draw = random.Random(2)
    prints = set()
    for _ in range(60):
        base = draw.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for _ in range(8)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    found = near_pairs(spark.createDataFrame(list(enumerate(signed)), "node long, print long")).collect()
    wanted = {(i, j) for i, a in enumerate(signed) for j, b in enumerate(signed[:i]) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    assert len(found) == len(wanted) and {(max(r), min(r)) for r in found} == wanted


def test_copies_and_odd_rows(odd_docs, no_docs):
    rows = {(r.doc_id, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (5, 1), (3, 3), (4, 3), (7, 7), (None, 3)} <= rows
    assert fingerprint_of(None) == fingerprint_of(" \n") == 0
    assert fingerprint_of("A b C") == fingerprint_of("a\tB c") != fingerprint_of("a b")
    kept = one_of_each_group(odd_docs).collect()
    assert sorted(r.doc_id or 0 for r in kept if r.doc_id != 6) == [0, 1, 3, 7] and kept[0].asDict().keys() == {"doc_id", "text", "score"}
    assert near_duplicates(no_docs).collect() == []
