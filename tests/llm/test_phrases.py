import random
import re
from collections import Counter, defaultdict

import pytest

from vitrina.llm import phrases


def by_hand(rows, least, top):
    """The same phrases from counts of all word sequences."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, times in counts.items():
        found = []
        for phrase, a in times.items():
            longer = max((t for p, t in times.items() if len(p) == 3 and phrase in (p[:2], p[1:]) and t >= least), default=0)
            if len(phrase) > 1 and a >= least and (not longer or 100 * longer < 50 * a):
                cuts = [(times[phrase[:k]], times[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        n = sum(t for p, t in times.items() if len(p) == 1)
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return result


@pytest.mark.parametrize("budget", [1 << 21, 200])
def test_phrases_equal_those_counted_by_hand(spark, monkeypatch, budget):
    # The small budget splits the tree into many groups and lets frequent words reach over several of them.
    from vitrina.llm.phrases import collocations
    draw = random.Random(3)
    vocabulary = ["the", "The", "of", "New", "York", "é", "É", " x", "a-b", "\x00", "day"]
    def text():
        return "".join(draw.choice(vocabulary) + draw.choice("  \t\t  .,\n") for _ in range(draw.randrange(80)))
    rows = [(draw.choice(["en", "fr", None]), text()) for _ in range(150)] + [("en", None), ("en", ""), ("de", ". ,"), ("en", "new york " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    if budget < 1000:
        monkeypatch.setattr(phrases, "BUDGET", budget)
        monkeypatch.setattr(phrases, "CHUNK", 500)
    found = [tuple(r) for r in collocations(docs, 5, 40).collect()]
    assert sorted(found) == sorted(by_hand(rows, 5, 40)) and len(found) > 60


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts of a corpus a million times as large."""
    counts = [("en", "a", 3 * 10**12), ("en", "b", 10**12), ("en", "a b", 10**12 - 1)]
    sizes = spark.createDataFrame([("en", 4 * 10**12)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (spark.createDataFrame(counts, "lang string, phrase string, times long"), sizes))
    row = phrases.collocations(sizes).first()
    assert row.score == 10**6 * (10**12 - 1)**2 // (3 * 10**24) == 333333


def test_odd_tables(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs, lang="score").collect() == []
    assert {r.lang for r in phrases.collocations(odd_docs, 1, lang="score").collect()} == {"a", "b", "d", "e", "f"}
