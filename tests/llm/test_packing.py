import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest

from vitrina.llm.packing import pack_documents, places, plan


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_once_in_few_sequences(seed):
    draw = random.Random(seed)
    counts = Counter(min(1024, max(1, int(draw.lognormvariate(5.5, 1.2)))) for _ in range(3000))
    patterns = plan(counts)
    used = Counter()
    for pattern in patterns:
        assert 0 < sum(pattern.lengths) <= 1024 and pattern.copies > 0
        for length in pattern.lengths:
            used[length] += pattern.copies
    assert used == counts
    least = -(-sum(n * c for n, c in counts.items()) // 1024)
    assert sum(p.copies for p in patterns) <= 1.01 * least + 1


def best_fit_decreasing(lengths):
    """Number of sequences if each piece, longest first, goes to the fullest one with room."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else 1024) - length)
    return len(gaps)


@pytest.mark.parametrize("shortest, longest", [(1, 1024), (250, 700), (1, 300), (340, 345)])
def test_plan_needs_no_more_sequences_than_best_fit(shortest, longest):
    draw = random.Random(longest)
    lengths = [draw.randint(shortest, longest) for _ in range(3000)]
    assert sum(p.copies for p in plan(Counter(lengths))) <= best_fit_decreasing(lengths)


def test_gaps_are_closed_exactly_by_up_to_three_pieces():
    assert sum(p.copies for p in plan({1000: 5, 24: 5, 700: 4, 200: 4, 124: 4, 600: 2, 300: 2, 100: 2, 14: 2, 10: 2})) == 12
    assert plan({}) == []
    with pytest.raises(ValueError):
        plan({1025: 1})


def test_places_fill_sequences_without_overlap():
    taken = defaultdict(list)
    for length, first, after, each, sequence, offset in places(plan({300: 7, 512: 3, 100: 40, 1024: 2})):
        for rank in range(after - first):
            at = offset + rank % each * length
            taken[sequence + rank // each].append((at, at + length))
    for spans in taken.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= 1024


def test_documents_are_cut_and_packed(spark, odd_docs, no_docs, vocabulary):
    long = spark.createDataFrame([(9, " the" * 2500, "z")], odd_docs.schema)
    rows = pack_documents(odd_docs.union(long), vocabulary).collect()
    assert [(r.piece, r.start, r.length) for r in sorted(r for r in rows if r.doc_id == 9)] == [
        (0, 0, 453), (1, 453, 1024), (2, 1477, 1024)]
    assert {r.doc_id: r.length for r in rows if r.doc_id in (1, 2)} == {1: 1, 2: 1}
    assert sum(r.doc_id == 4 for r in rows) == 2
    room = defaultdict(list)
    for r in rows:
        room[r.sequence_id].append((r.offset, r.length))
    for spans in room.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack_documents(no_docs, vocabulary).collect() == []


def test_sequences_decode_to_the_documents(spark, odd_docs, no_docs, vocabulary):
    from tokenizers import Tokenizer
    from vitrina.llm.packing import training_sequences
    tokenizer = Tokenizer.from_file(vocabulary)
    long = " ".join(f"word{i}" for i in range(2000))
    docs = odd_docs.where("doc_id is not null").select("doc_id", "text").union(spark.createDataFrame([(50, long)], "doc_id long, text string"))
    pieces = training_sequences(docs, vocabulary).collect()
    texts = {}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.sequence_id if r.doc_id == 4 else 0, r.offset if r.doc_id == 4 else 0, r.start)):
        assert len(row.ids) == row.length
        texts.setdefault(row.doc_id, []).extend(row.ids)
    assert tokenizer.decode(texts[50][:-1], skip_special_tokens=False) == long and texts[50][-1] == 2
    assert texts[1] == texts[2] == [2] and texts[4] == texts[3] * 2
    assert training_sequences(no_docs, vocabulary).collect() == []
