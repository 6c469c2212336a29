import random

from vitrina.llm.winnowing import compare_with_edits, hashes, places, with_marks


def test_shared_words_leave_a_shared_hash(spark):
    draw = random.Random(1)
    rows = []
    for i in range(40):
        shared = [f"s{i}_{j}" for j in range(11)]
        rows += [(i, " ".join([draw.choice("abcde") for _ in range(draw.randint(0, 30))] + shared
                              + [draw.choice("abcde") for _ in range(draw.randint(0, 30))])) for _ in range(2)]
    found = {}
    for r in with_marks(spark.createDataFrame(rows, "id long, text string"), "text", "m").select("id", hashes("m").alias("h")).collect():
        found.setdefault(r.id, []).append(set(r.h))
    assert all(a & b for a, b in found.values())


def test_rightmost_of_equal_hashes_is_kept(spark):
    frame = spark.createDataFrame([("a a a a a a a a a a a a a",), ("a b",), (" ",), (None,)], "text string")
    kept = [r[0] for r in with_marks(frame, "text", "m").select(places("m")).collect()]
    assert kept == [[7, 8, 9], [0], [], []]


def test_edits_take_the_start_of_the_next_document(spark, odd_docs, no_docs):
    docs = {1: "é" * 9, 5: "abcdefgh", 7: None, 20: "x" * 3}
    frame = spark.createDataFrame([(k, t, "edited") for k, t in docs.items()], "doc_id long, text string, edited string")
    rows = {r.doc_id: r for r in compare_with_edits(frame.repartition(3)).collect()}
    assert {k: (r.n_chars, r.edited) for k, r in rows.items()} == {
        1: (9, "é" * 7 + "ab"), 5: (8, "abcdef"), 7: (0, ""), 20: (3, "xxx")}
    assert rows[7].near_edited == 1 and rows[7].near_next == 0
    assert len(compare_with_edits(odd_docs).collect()) == 9
    assert compare_with_edits(no_docs).collect() == []
