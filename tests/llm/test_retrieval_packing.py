"""Sequences of related documents: exact round trips, and made-up topics that must stay together."""

import random
from collections import defaultdict

from tokenizers import Tokenizer

from storepulse.llm import retrieval_packing
from storepulse.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, size int, topic string"


def test_ids_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(retrieval_packing, "SHARD_DOCS", 20)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["red", "Green", "bleu,", "zwölf", "x1"], k=rng.choice([0, 1, 40, 700]))), 1, "t") for i in range(80)]
    rows += [(500, None, None, None), (501, " \n ", None, None), (502, rows[3][1], None, None), (None, "alone", None, None), (503, "long " * 9000, None, None)]
    found = retrieval_packing.pack_related(spark.createDataFrame(rows, SCHEMA).repartition(2), tokenizer_file(), 256).collect()
    coder, pieces, sequences = Tokenizer.from_file(tokenizer_file()), defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text, *_ in rows:
        ids = [i for piece in sorted(pieces[doc_id], key=lambda p: p.start) for i in piece.ids]
        assert ids == coder.encode(text or "", add_special_tokens=False).ids + [1]
        assert {piece.doc_tokens for piece in pieces[doc_id]} == {len(ids)}
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert (row.offset, row.length) == (end, len(row.ids))
            end += row.length
        assert end == 256 or (end < 256 and end & (end - 1) == 0)


def test_sequences_hold_one_topic(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("bcdfglmnprst", k=5)) for _ in range(400)]
    common = words[:40]
    rows = [(i, " ".join(rng.choices(common, k=20) + rng.choices(words[40 + 36 * (i % 10) : 76 + 36 * (i % 10)], k=30)), 0, "") for i in range(600)]
    found = retrieval_packing.pack_related(spark.createDataFrame(rows, SCHEMA), tokenizer_file(), 1024, keep_ids=False).collect()
    sequences = defaultdict(lambda: defaultdict(int))
    for row in found:
        sequences[row.sequence_id][row.doc_id % 10] += row.length
    tokens = sum(sum(topics.values()) for topics in sequences.values())
    assert sum(max(topics.values()) for topics in sequences.values()) > 0.8 * tokens


def test_no_rows(spark):
    assert retrieval_packing.pack_related(spark.createDataFrame([], SCHEMA), tokenizer_file()).collect() == []
