"""Small hand-made corpora; every text, number and address here is made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from storepulse.llm import jobs, language_model, line_quality, mixing, ngram_join, packing, personal_data, repeated_passages, toxicity, url_reputation, vector_join

SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéüo", k=rng.randint(2, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 80, 300]))) for _ in range(40)]
    near = []
    for text in base[:20]:
        words = text.split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=40))
    mixed = [f"{a} {passage} {b}" for a, b in zip(base[20:30], base[30:40])]
    return [*base, *near, *mixed, base[0], base[0].upper(), None, "", " \n ", "one", "one", "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else "de", 0.5) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (3, texts[3], "en", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_equal_brute_force(docs, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, part = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    found = ngram_join.ngram_components(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), part[row.doc_id])
        else:
            assert row.component_id is None


def test_linked_sets_in_tree_order():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 10_000, 60)) for _ in range(5)]
    sets = [np.unique(np.append(b[rng.random(len(b)) > 0.05], rng.integers(0, 10_000, 2))) for b in base for _ in range(12)]
    group = ngram_join.linked_sets(sets, 80, list(range(len(sets))))
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    assert len(set(zip(group, part))) == len(set(group)) == len(set(part))


def test_large_groups_lose_no_link(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in ngram_join.ngram_components(docs).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK", 2)
    monkeypatch.setattr(ngram_join, "PIVOTS", 1)
    assert {(r.doc_id, r.component_id) for r in ngram_join.ngram_components(docs).collect()} == whole


def test_transforms_are_merged_in_few_passes(monkeypatch):
    rng = np.random.default_rng(2)
    data = rng.choice(np.frombuffer(b"ab", np.uint8), 600)
    data[300:420] = data[:120]
    halves = data[:300], data[300:]
    orders = [repeated_passages.rotations(half) for half in halves]
    sorts, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **k: sorts.append(1) or argsort(*a, **k))
    source, run = repeated_passages.merge_transforms(*(half[order - 1] for half, order in zip(halves, orders)))
    assert len(sorts) < 10
    places = [iter(order) for order in orders]
    merged = [(np.roll(halves[right], -next(places[right]))[:50]).tobytes() for right in source.astype(int)]
    assert merged == sorted(merged)
    assert [a == b for a, b in zip(merged, merged[1:])] == (run[1:] == run[:-1]).tolist()
    assert len(set(merged)) < len(merged)


def test_repeated_passages_equal_brute_force(docs, texts):
    owner = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            owner.setdefault(raw[p : p + 50], i)
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        raw = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 49):
            if owner[raw[p : p + 50]] < row.doc_id:
                gone[p : p + 50] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(raw), gone.sum(), kept)


def test_packing_is_gapless_and_gives_back_all_tokens(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    total = rows.groupby("sequence_id").length.sum()
    assert total.max() <= 64 and len(total) <= -(-total.sum() // 64) + 2
    tokenizer = Tokenizer.from_file(path)
    for i in (0, 5, 45, 62, 63, 64):
        pieces = rows[rows.doc_id == i].sort_values("piece")
        assert [x for ids in pieces.ids for x in ids] == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]


def test_word_ids_equal_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder, rng = packing.WordTokenizer(path), random.Random(6)
    words = ["".join(rng.choices("aaabcdeeeéüßñinotrsth", k=rng.randint(1, 14))) for _ in range(5000)]
    odd = "it's don't É e\u0301 ÿ ß ẞ ﬁ µ a`b ` `` 12ab x... «a» 漢字 👍 \x1c a\x85b a\u00a0b <|endoftext|> <|EndOfText|> A\tB\n\nc"
    for text in [" ".join(words), odd, *odd.split(), "", " \n "]:
        ids = np.frombuffer(coder.encode(text.encode()), "<u4").tolist()
        assert ids == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_each_distinct_word_is_encoded_once_for_many_texts():
    coder, asked = packing.WordTokenizer(jobs.tokenizer_file()), []
    encode = coder.plain.encode
    coder.plain.encode = lambda words: asked.extend(words.to_pylist()) or encode(words)
    texts = ["red blue", None, "", " \n", "Red, red. BLUE!", "x1 <|endoftext|> red"]  # made up for the test
    ids, at = coder.encode_all(pa.array(texts * 3), packing.END_ID)
    assert sorted(asked) == ["blue", "red"]
    for text, a, b in zip(texts * 3, at[:-1], at[1:], strict=True):
        assert ids[a:b].tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_personal_data_spans_and_mask(spark):
    text = "é mail ann@mail.example or +1 (212) 555-0100, card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.1, 300.1.1.1, DE89 3704 0044 0532 0130 00"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = {r.doc_id: [(s["kind"], text[s["start"] : s["end"]]) for s in r.personal_data] for r in personal_data.find_personal_data(df).collect()}
    assert spans[1] == [("email", "ann@mail.example"), ("phone", "+1 (212) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert spans[2] == spans[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[1] == "é mail [EMAIL] or [PHONE], card [CARD], not 4111 1111 1111 1112, host [IP], 300.1.1.1, [IBAN]"
    assert masked[2] is None and masked[3] == ""


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.net/en/1", "http://x.example.net/de", "http://bad.org/x?y", "no url", None] + [f"http://worse.com/de/{i}" for i in range(30)] + ["http://worse.com/en/1"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "worse.com/de/": "block"}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(df, rules).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("x.example.net", "/de", "net/", "block")
    assert found[2][:3] == ("bad.org", "/x", None)
    assert found[3][:3] == found[4][:3] == ("", "", None)
    assert found[35] == ("worse.com", "/en/1", None, "block")


def test_hosts_with_bad_documents_are_blocked(spark, out_dir):
    pages = [(i, f"http://{'worse' if i < 40 else 'fine'}.com/en/{i}{'/' if i % 2 else '?page=2'}") for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{out_dir}/pages.parquet")
    labels = [(i, int(i >= 40 or i % 2), int(i < 40 and i % 2)) for i in range(80) if i % 5]  # some pages have no label
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    found = {r.page_id: r.verdict for r in jobs.url_verdicts(spark, out_dir).collect()}
    assert found == {i: "block" if i < 40 else "allow" for i in range(80)}


def test_toxicity_ignores_who_is_mentioned(spark):
    rng = random.Random(1)
    words = [f"word{c}" for c in "abcdefghijklmnopqrst"]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = rng.choice(["muslims", "christians"]) if toxic or i % 7 == 0 else ""
        texts.append(" ".join([*rng.choices(words, k=20), group, "vilestuff" if toxic else ""]))
        labels.append(float(toxic))
    def features(text):
        return np.unique(toxicity.text_features(pa.array([text]))[1])

    model = toxicity.fit_words([features(t) for t in texts], np.array(labels))
    neutral, other, bad, empty = model.score(pa.array(["worda muslims wordb", "worda jews wordb", "worda vilestuff", None]))
    assert bad > 0.5 > 0.3 > neutral and abs(neutral - other) < 0.25 and empty < 0.3


def test_toxicity_of_a_group_that_toxic_texts_often_name():
    rng = random.Random(2)
    words, texts, labels = [f"word{c}" for c in "abcdefghijklmnopqrst"], [], []
    for i in range(900):
        toxic = i % 3 == 0
        group = rng.choice(["muslims", "juifs"]) if rng.random() < (0.8 if toxic else 0.05) else ""
        texts.append(" ".join([*rng.choices(words, k=20), group, rng.choice(["vilestuff", "uglystuff"]) if toxic else ""]))
        labels.append(float(toxic))
    features = [np.unique(toxicity.text_features(pa.array([text]))[1]) for text in texts]
    model = toxicity.fit_words(features, np.array(labels))
    plain, *neutral, bad = model.score(pa.array(["worda wordb", "worda muslims wordb", "worda juifs wordb", "worda muslimische wordb", "muslims vilestuff"]))
    assert bad > 0.5 and max(neutral) < 0.3 and np.abs(np.array(neutral) - plain).max() < 0.05


def test_line_model_and_counts(spark):
    good, junk = "This is a plain sentence of the text.", "AB## | CD$$ | EF%% | GH&&"
    labelled = [(i, "\n".join([good if i % 2 else junk] * 5 + [f"line {i}."]), i % 2) for i in range(60)]
    df = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    model = line_quality.fit_line_model(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    sentences = [" ".join(random.Random(k).sample("the a of tree house walks under green river stone".split(), 9)).capitalize() + "." for k in range(9)]
    tests = [(1, "\n".join(sentences)), (2, "\n".join([junk + str(k) for k in range(20)])), (3, None), (4, "a b c a b c\nx\nx")]
    found = {r.doc_id: r for r in line_quality.judge_quality(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found[1].kept and not found[2].kept and not found[3].kept
    assert (found[4].n_words, found[4].word_chars, found[4].n_dup_lines, found[4].n_repeat_words) == (8, 8, 1, 6)


def test_mixing_reaches_targets(docs, spark):
    rows = [(i, ("der die das und " if i % 4 == 0 else "the of and to ") * 10, "de" if i % 4 == 0 else "en") for i in range(200)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix_documents(df, df.withColumnRenamed("lang", "domain"), {"en": 0.5, "de": 0.5})
    share = mixed.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("member")[0]) / F.sum(F.col("tokens") * F.col("rate"))).first()[0]
    assert share == pytest.approx(0.5, abs=0.01) and mixed.count() == 201


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 32))
    rows = [*base.tolist(), *(base[:20] + rng.standard_normal((20, 32)) * 0.1).tolist(), base[0].tolist(), (base[1] * 3).tolist(), None, [0.0] * 32, [float("nan")] * 32]
    found = vector_join.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    unit = np.array([r if r else [0.0] * 32 for r in rows])
    unit = np.nan_to_num(unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9))
    links = (unit @ unit.T >= 0.9).sum(1) - (np.abs(unit).sum(1) > 0)
    assert len(found) == len(rows) and all(r.n_links == links[r.vec_id] for r in found)
    assert {r.vec_id: r.component_id for r in found}[60] == 0


def test_vectors_link_with_those_of_their_length(spark):
    rng = np.random.default_rng(7)
    short, long = rng.standard_normal((2, 24)), rng.standard_normal(40)
    rows = [short[0], short[1], short[0] + 0.01, short[1] * 2, long, long + 0.01, rng.standard_normal(50)]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.near_vectors(df).collect()}
    assert found == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_language_model_scores_each_id_once(docs):
    first = np.cumsum([0, 1, 16, 17, 40, 100])
    place, _, scored = language_model.windows(np.arange(first[-1]), first)
    assert sorted(place[scored].tolist()) == list(range(first[-1]))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = language_model.score_texts(docs, F.lit(True), path).collect()
    assert len(found) == docs.count() and all(r.n_known == r.n_tokens and r.score < 0 and r.base_score < 0 for r in found)


def test_language_model_learns_from_every_id(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["tree", "house", "river", "stone"], k=k)) for k in (1, 40, 5000)]
    learned = []
    monkeypatch.setattr(language_model, "train", lambda model, windows: learned.extend(windows.select("windows").collect()))
    language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True), path)
    coder = packing.WordTokenizer(path)
    size = coder.tokenizer.get_vocab_size()
    found = np.concatenate([np.frombuffer(r.windows, np.uint16).reshape(-1, language_model.WINDOW + 1)[:, 1:].ravel() for r in learned])
    ids = np.concatenate([np.append(np.frombuffer(coder.encode(t.encode()), "<u4"), packing.END_ID) for t in texts])
    assert np.bincount(found[found < size], minlength=size).tolist() == np.bincount(ids, minlength=size).tolist()


def test_language_model_uses_few_windows_once_too(spark, monkeypatch, tmp_path):
    log = str(tmp_path / "used")

    def learn(model, *_):
        def run(batches):
            with open(log, "ab") as used:
                for batch in batches:
                    used.write(b"".join(batch.column("windows").to_pylist()))
            return iter(())

        return run

    monkeypatch.setattr(language_model, "_learn", learn)
    rows = [(k % language_model.ROUNDS, 1, bytes([k])) for k in range(10)]
    model = language_model.AttentionModel.untrained(np.array([9, 9, 3, 3]))
    language_model.train(model, spark.createDataFrame(rows, "code long, n long, windows binary"))
    with open(log, "rb") as used:
        assert sorted(used.read()) == list(range(10))


def test_language_model_context_tells_ids_of_a_class_apart(monkeypatch):
    monkeypatch.setattr(language_model, "CLASSES", 2)
    pairs = np.tile([[0, 2], [1, 3]], (1, language_model.WINDOW))[:, : language_model.WINDOW + 1]
    model = language_model.AttentionModel.untrained(np.array([9, 9, 3, 3]))
    assert model.group[2] == model.group[3]
    model.learn([pairs] * 200)
    usual, swapped = model.score(np.array([0, 2, 0, 2, 0, 3, 0, 3]), np.array([0, 4, 8]))
    assert usual > swapped + 1


@pytest.mark.parametrize("classes", [7, 220])
def test_language_model_equals_one_window_at_a_time(classes, monkeypatch):
    monkeypatch.setattr(language_model, "CLASSES", classes)
    rng = np.random.default_rng(2)
    ids, first = rng.integers(0, 50, 100), np.cumsum([0, 1, 16, 17, 66])
    model = language_model.AttentionModel.untrained(np.bincount(ids, minlength=50))
    model.learn([rng.integers(0, 50, (40, language_model.WINDOW + 1))] * 20)
    for text, found in enumerate(model.score(ids, first)):
        own = ids[first[text] : first[text + 1]]
        before, total = np.append(language_model.START, own[:-1]), 0.0
        for i, wanted in enumerate(own):
            # The first window scores all its ids, each later one those that the window before didn't reach.
            start = max(0, -(-(i + 1 - language_model.WINDOW) // language_model.STRIDE)) * language_model.STRIDE
            row = np.zeros(language_model.WINDOW, np.int64)
            row[: i + 1 - start] = before[start : i + 1]
            h = model._forward(model.rank[row][None])[-1][0, i - start]
            up = np.exp(h @ model.weights["out"] + model.weights["bias"])
            inner = model.weights["inner"] @ h + model.weights["inner_bias"]
            whole = np.log(np.bincount(model.group, np.exp(inner)))
            logs = np.log(up / up.sum())[model.group] + inner - whole[model.group]
            assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)
            total += logs[model.rank[wanted]]
        assert found == pytest.approx(total / np.log(10), abs=1e-3)


def test_language_model_slopes_equal_differences(monkeypatch):
    monkeypatch.setattr(language_model, "CLASSES", 7)
    rng = np.random.default_rng(3)
    model = language_model.AttentionModel.untrained(np.ones(50))
    model.learn([rng.integers(0, 50, (40, language_model.WINDOW + 1))] * 20)
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}
    ids = rng.integers(0, 50, (4, language_model.WINDOW + 1))
    rows, wanted = model.rank[ids[:, :-1]], model.rank[ids[:, 1:]]

    def loss():
        h = model._forward(rows)[-1]
        up = np.exp(h @ model.weights["out"] + model.weights["bias"])
        inner = h @ model.weights["inner"].T + model.weights["inner_bias"]
        whole = np.log(np.exp(inner) @ np.eye(len(model.edge) - 1)[model.group])
        logs = (np.log(up / up.sum(2, keepdims=True)) - whole)[:, :, model.group] + inner
        return -np.take_along_axis(logs, wanted[:, :, None], 2).mean()

    for name, slope in model._slopes(rows, wanted).items():
        w, at = model.weights[name], np.unravel_index(np.abs(slope).argmax(), slope.shape)
        w[at] += 1e-4
        above = loss()
        w[at] -= 2e-4
        below = loss()
        w[at] += 1e-4
        assert slope[at] == pytest.approx((above - below) / 2e-4, rel=0.01), name


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert ngram_join.ngram_components(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert language_model.score_texts(none, F.lit(True), path).count() == 0
    assert mixing.mix_documents(none, none.select("text", F.col("lang").alias("domain")), {"en": 1.0}).count() == 0
    assert vector_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert url_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).count() == 0
