"""Held-out accuracy of the learned scorers, on texts that are made up for the tests."""

import random

import numpy as np

from vitrina.llm import quality_classifier, quality_rules, toxicity
from vitrina.llm.text_stats import COUNTS, counts_of

def prose(draw, size=60):
    return " ".join(draw.choices(["the", "of", "river", "stone", "light", "walked", "slowly", "green", "house", "under"], k=size // 2)
                    + [f"word{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(size // 2)])


def labelled(spark, seed, junk):
    draw = random.Random(seed)
    rows = [(i, junk(draw) if i % 4 == 0 else prose(draw), int(i % 4 != 0)) for i in range(600)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_machine_learns_what_only_pairs_of_terms_tell():
    draw = random.Random(4)
    texts, labels = [], []
    for _ in range(3000):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        texts.append(" ".join(["calm", "day"] + ["zork"] * insult + ["plovian"] * group))
        labels.append(int(insult and group))
    model = toxicity.fit([toxicity.term_slots(t) for t in texts[:2000]], np.array(labels[:2000]))
    assert ((model.score(texts[2000:]) >= 0.5) == np.array(labels[2000:])).mean() > 0.99


def test_machine_learns_pairs_whose_terms_tell_nothing_alone():
    draw = random.Random(6)
    texts, labels = [], []
    for _ in range(3000):
        first, second = draw.random() < 0.5, draw.random() < 0.5
        texts.append(" ".join([prose(draw)] + ["zork"] * first + ["plovian"] * second))
        labels.append(int(first == second))
    model = toxicity.fit([toxicity.term_slots(t) for t in texts[:2000]], np.array(labels[:2000]))
    assert ((model.score(texts[2000:]) >= 0.5) == np.array(labels[2000:])).mean() > 0.95


def test_rare_terms_count_if_their_labels_are_clear():
    draw = random.Random(7)
    rare = [i % 500 == 0 for i in range(5000)]
    texts = [prose(draw) + " zork" * r for r in rare]
    labels = np.array([int(r or i % 10 == 1) for i, r in enumerate(rare)])
    model = toxicity.fit([toxicity.term_slots(t) for t in texts], labels)
    plain, marked = model.score(["the green house", "the green zork house"])
    assert plain < 0.5 < marked


def test_toxicity_with_odd_rows(spark, odd_docs, no_docs):
    draw = random.Random(8)
    rows = [(i, prose(draw) + (" zork" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int"))
    model = toxicity.learn(frame.drop("toxic"), labels)
    assert model.score(["a zork walked", "a stone walked"]).round().tolist() == [1, 0]
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(toxicity.score("text", model)).collect())
    assert toxicity.learn(no_docs, labels).score(["", None]).tolist() == [0.5, 0.5]


def test_rules_reject_held_out_junk_and_keep_prose(spark, odd_docs, no_docs):
    def junk(draw):
        return " ".join(w + draw.choice(["***", "$$$"]) for w in prose(draw).split())
    _, frame = labelled(spark, 1, junk)
    rules = quality_rules.learn(frame.drop("quality"), frame.select("doc_id", "quality"))
    assert rules and all(len(rule) <= quality_rules.MOST_CONDITIONS for rule in rules)
    rows, held_out = labelled(spark, 2, junk)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(held_out, rules).collect()}
    assert np.mean([kept[i] == bool(q) for i, _, q in rows]) > 0.98
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(odd_docs, rules).collect()}
    assert verdicts[1] == verdicts[2] == verdicts[7] == (True, False) and verdicts[3] == (False, True)
    assert quality_rules.accepted(odd_docs.withColumnRenamed("score", "kept"), rules).columns == ["doc_id", "text", "kept"]
    assert quality_rules.learn(no_docs, frame) == [] and quality_rules.judge(no_docs, []).collect() == []


def test_classifier_learns_without_labels(spark, odd_docs, no_docs):
    def junk(draw):
        return draw.choice([prose(draw).upper().replace(" ", "!! ") + "!!", " | ".join(prose(draw).split()), "spam egg " * 60])
    _, frame = labelled(spark, 3, junk)
    model = quality_classifier.learn(frame)
    rows, held_out = labelled(spark, 4, junk)
    score = {r.doc_id: r.s for r in held_out.select("doc_id", quality_classifier.score("text", model).alias("s")).collect()}
    assert np.mean([(score[i] >= 0.5) == bool(q) for i, _, q in rows]) > 0.97
    assert len(odd_docs.select(quality_classifier.score("text", quality_classifier.learn(odd_docs))).collect()) == 9
    assert quality_classifier.learn(no_docs).score([np.zeros(0, np.int32)]).tolist() == [0.5]


def test_counts():
    text = "a b c d e\na b c d e\n \n| X!\n"
    assert dict(zip(COUNTS, counts_of(text))) == dict(n_words=12, word_chars=13, n_symbols=1, n_dup_lines=1,
                                                      n_repeat_words=10, n_upper=1, n_marks=1, n_distinct=7)
    assert counts_of(None) == counts_of("") == (0,) * len(COUNTS)
