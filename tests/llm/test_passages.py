import random

import pyarrow as pa

from vitrina.llm.passages import _recurring, shortened, without_repeats
from vitrina.llm.words import Words


def by_hand(docs):
    seen, kept = set(), {}
    for key, text in sorted(docs.items()):
        words = (text or "").encode().split()
        covered = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                covered.update(range(start, start + 20))
            seen.add(window)
        kept[key] = (b" ".join(w for i, w in enumerate(words) if i not in covered).decode(), len(words), len(covered))
    return kept


def test_repeats_are_cut_as_by_hand(spark):
    draw = random.Random(11)
    passage = [[f"p{n}_{i}" for i in range(draw.randint(19, 70))] for n in range(6)]
    docs = {0: None, 1: "", 2: "  a b ", 3: "tick tock " * 40, 4: " ".join(passage[0] * 3)}
    for key in range(5, 60):
        words = []
        for _ in range(draw.randint(1, 4)):
            part = draw.choice(passage)
            start = draw.choice([0, 0, draw.randrange(len(part))])
            words += part[start:start + draw.randint(15, 70)] + draw.choices(["the", "of", "x", "y"], k=draw.randint(0, 9))
        docs[key] = draw.choice([" ", "\n", "\t "]).join(words)
    frame = spark.createDataFrame([(k, t, -1) for k, t in docs.items()], "doc_id long, text string, n_words int").repartition(3)
    found = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in without_repeats(frame).collect()}
    assert found == by_hand(docs)


def test_windows_with_half_equal_digests_stay(spark):
    start = " ".join(f"word{i}" for i in range(19))
    # Endings made up for the test, so that the upper 32 bits of both windows' digests are equal.
    texts = [f"{start} end124163", f"{start} end126433"]
    first, second = (int(Words(t).digests(20)[0]) for t in texts)
    assert first >> 32 == second >> 32 and first != second
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.kept_text, r.n_removed) for r in rows} == {0: (texts[0], 0), 1: (texts[1], 0)}


def test_rows_of_a_frequent_phrase_are_passed_on_at_once():
    rows = [(1, 0, 1), (2, 0, 2), (3, 0, 1), *((4, shard, 1) for shard in range(50)), (5, 0, 1), (6, 7, 1), (6, 8, 1), (7, 0, 1)]
    read, passed = 0, []

    def batches():
        nonlocal read
        for phrase, shard, times in rows:
            read += 1
            yield pa.RecordBatch.from_pydict({"phrase": [phrase], "shard": [shard], "times": [times]})

    for batch in _recurring(batches()):
        passed += zip(batch["phrase"].to_pylist(), batch["shard"].to_pylist())
        assert len(passed) >= read - 3
        if passed[-1][0] == 4 and passed[-1][1] == 49:
            break
    assert passed == [(2, 0), *((4, shard) for shard in range(50))]
    whole = pa.RecordBatch.from_pydict(dict(zip(("phrase", "shard", "times"), map(list, zip(*rows)))))
    found = [(p, s) for b in _recurring(iter([whole.slice(0, 9), whole.slice(9)]))
             for p, s in zip(b["phrase"].to_pylist(), b["shard"].to_pylist())]
    assert found == [*passed, (6, 7), (6, 8)]


def test_odd_rows_stay(odd_docs, no_docs):
    rows = shortened(odd_docs).collect()
    assert len(rows) == 9 and rows[0].asDict().keys() == {"doc_id", "text", "score"}
    texts = {r.doc_id: r.text for r in rows}
    assert texts[4] == "" and texts[1] is None and texts[5] == " \n\t " and texts[None] == texts[3]
    assert without_repeats(no_docs).collect() == []


def test_long_words_made_of_the_same_parts_differ(spark):
    """Two words of 2048 letters whose letters, weighted by their places, add up to the same number modulo 2^64."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))
    rest = " ".join(f"word{i}" for i in range(19))
    frame = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{one} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeats(frame).collect()} == {1: 0, 2: 0, 3: 20}
    # The same pattern made of two words, within one window.
    draws = [" ".join("xy"[s ^ flip] for s in signs[:16]) + " a b c d" for flip in (0, 1)]
    assert len({int(Words(t).digests(20)[0]) for t in draws}) == 2


def test_very_long_text(spark):
    text = " ".join(f"w{i}" for i in range(1_000_000))
    frame = spark.createDataFrame([(1, text), (2, text[-300:])], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeats(frame).collect()} == {1: 0, 2: len(text[-300:].split()) - (text[-301] != " ")}
