"""Runs of repeated words beside a search over all periods; all texts are made up."""

import random

from storepulse.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs int, best string"


def search(words):
    """Every run by comparing the text with itself at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(6, 4 * q) and not any(words[i : i + length - d] == words[i + d : i + length] for d in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_equals_brute_force(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 4, 8])], k=rng.randint(0, 50))
        loop = rng.choices("abxyz", k=rng.randint(1, 8))
        place = rng.randint(0, len(words))
        words[place:place] = (loop * 9)[: rng.randint(0, 9 * len(loop))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words), 1, "x"))
    rows += [(7, rows[7][1], None, None), (None, "a a a a a a a", None, None), (900, None, None, None), (901, "", None, None), (902, " \t ", None, None)]
    rows += [(903, "w " * 30_000, None, None), (904, " ".join(str(k % 900) for k in range(20_000)), None, None)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    texts = {row[0]: (row[1] or "").split() for row in rows}
    for row in found:
        runs = [tuple(run) for run in row.runs]
        if row.doc_id in (903, 904):
            assert runs == ([(0, 30_000, 1)] if row.doc_id == 903 else [(0, 20_000, 900)])
            continue
        assert runs == search(texts[row.doc_id])
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(texts[row.doc_id]) if k not in gone)


def test_digest(spark):
    texts = ["x " + "a b " * 5 + "c " * 10, "one two three", "a " * 8 + "b " * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r[1:6] for r in periodic_runs.run_digest(periodic_runs.collapse_runs(docs)).collect()}
    assert found == {0: (2, 11, 10, 1, 10_000), 1: (0, None, None, None, None), 2: (2, 0, 8, 1, 8000)}


def test_no_rows(spark):
    assert periodic_runs.run_digest(periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA))).collect() == []
