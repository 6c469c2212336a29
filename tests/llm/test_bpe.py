import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm.bpe import codec, decode, encode

PARTS = ["a", "aa", " ", "  ", "\n", "\t", "\r\n", "　", "\x1c", "\x85", "'s", "'ll", "1", "99", "é", "中文", "<|endoftext|>",
         "<|end", "!", "...", "the", "ing", "antidis", "\U0001f600", "́", "straße", "Ωmega"]


def test_ids_equal_those_of_the_tokenizers_library(vocabulary):
    library, own, draw = Tokenizer.from_file(vocabulary), codec(vocabulary), random.Random(3)
    texts = ["", "a" * 5000, *("".join(draw.choices(PARTS, k=draw.randint(0, 16))) for _ in range(4000))]
    for text in texts:
        ids = own.encode(text)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == text


def test_ids_that_split_a_character_decode_like_the_library(vocabulary):
    library, own = Tokenizer.from_file(vocabulary), codec(vocabulary)
    ids = own.encode("\U0001f600é")[1:]
    assert own.decode(ids) == library.decode(list(ids), skip_special_tokens=False)
    assert own.decode(np.zeros(0, np.int64)) == ""


def test_columns_round_trip_with_odd_rows(odd_docs, vocabulary):
    rows = odd_docs.withColumn("ids", encode("text", vocabulary)).withColumn("back", decode("ids", vocabulary)).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.back == (r.text or "") for r in rows)
    assert all((len(r.ids) == 0) == (not r.text) for r in rows)


def test_null_ids_decode_to_null(spark, vocabulary):
    ids = spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))
    assert ids.select(decode("ids", vocabulary)).first()[0] is None


def test_no_documents(no_docs, vocabulary):
    assert no_docs.select(encode("text", vocabulary)).collect() == []
