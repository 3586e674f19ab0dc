"""Text-preparation operators against brute force, round trips and odd rows.

All texts here are made up for the tests, insults included.
"""

import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradewind.llm import bpe, decontaminate, extract, fingerprint, hashing, language, near_duplicates, ngram_lm, quality, shards, toxicity
from tradewind.llm.samples import labelled_sample

SCHEMA = "doc_id long, text string, score string, label string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(30)]
    near = []
    for t in base[:15]:
        for _ in range(6):
            words = t.split()
            words[rng.randrange(len(words))] = "Changed"
            near.append(" ".join(words))
    odd = [None, "", " \n\t", "one", "One", "é—ß", "x " * 4000, base[0], base[0].upper()]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like results, a repeated row and a row without id."""
    rows = [(i, t, "s", "l") for i, t in enumerate(texts)] + [(3, texts[3], "s", "l"), (None, "no id at all", "s", "l")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", 4)  # large buckets are compared in blocks
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    sets = [shingles(t) for t in texts]
    owner = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    owner[i] = owner[j] = min(owner[i], owner[j])
    got = near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), owner[i], owner[i] == i) for i in range(len(texts))
    }


def test_one_outsider_is_not_a_reason_to_compare_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    members = spark.createDataFrame([(1, key, 0 if key else 9, 31) for key in range(31)], "band long, key long, label long, size long")
    dealt = near_duplicates.dealt_blocks(members).collect()
    assert len([r for r in dealt if r.key]) == 30  # each meets the outsider once
    assert {r.j for r in dealt if not r.key} == set(range(11)) and {r.i for r in dealt} == {0}


def test_less_similar_pairs_are_found_too(spark):
    """120 pairs that share four in ten shingles; each pair is its own component."""
    part = lambda name, n: " ".join(f"{name}_{j}" for j in range(n))
    texts = [f"{part(i, 64)} {part(f'{side}{i}', 40)}" for i in range(120) for side in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, 40).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i - i % 2) for i in range(240)}
    assert [near_duplicates.band_size(p) for p in (100, 75, 50, 9)] == [4, 4, 2, 1]
    with pytest.raises(ValueError):
        near_duplicates.band_size(5)


def test_leaks_match_brute_force(texts):
    long = [t for t in texts if t and len(t.split()) > 40]
    items = [("a", " ".join(long[0].split()[5:30])), ("b", "one"), ("c", "?"), ("d", long[1])]
    tables = decontaminate.search_tables(items)

    def words(t):
        return [w for chunk in decontaminate.word_chunks(t) for w in chunk]

    for text in texts:
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            size = min(10, len(v))
            windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
            at = [i for i in range(len(w) - size + 1) if tuple(w[i : i + size]) in windows]
            found |= {name} if at else set()
            hit |= {k for i in at for k in range(i, i + size)}
        count, spans, names = decontaminate.search(text, tables)
        assert (count, {k for a, b in spans for k in range(a, b)}, names) == (len(w), hit, found)


def test_blocks_of_a_benchmark_give_one_result(spark, docs, texts):
    items = [("a", texts[0]), ("b", " ".join(texts[0].split()[3:20])), ("c", texts[1])]
    whole = docs.select("doc_id", decontaminate.find_leaks(F.col("text"), [items]).alias("x"))
    parts = docs.select("doc_id", decontaminate.find_leaks(F.col("text"), [[i] for i in items]).alias("x"))
    rows = [sorted((str(r.doc_id), r.x.n_words, r.x.n_hit, sorted(r.x["items"])) for r in d.collect()) for d in (whole, parts)]
    assert rows[0] == rows[1]


def test_tokens_round_trip(docs):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    both = docs.select("text", bpe.round_trip(F.col("text"), ranks).alias("t"), bpe.encode(F.col("text"), ranks).alias("ids"))
    for r in both.select("*", bpe.decode(F.col("ids"), ranks).alias("back")).collect():
        assert bytes(r.t.decoded) == bytes(r.back) == (r.text or "").encode()
        assert r.t.ids == r.ids


def test_pieces_encode_like_the_whole():
    encoding = bpe._encoding(bpe.read_ranks(os.environ["TOKENIZER_DIR"]))
    text = "It's 12 o'clock,  \n\n isn't it?\t\x1c x é  " * 40
    pieces = list(bpe.safe_pieces(text, 50))
    assert len(pieces) > 10 and "".join(pieces) == text
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(1)
    words = {"aa": "lo la mola tola sola".split(), "bb": "kre krust prek strik gurk".split()}
    pairs = [(" ".join(rng.choices(words[k], k=30)), k) for k in words for _ in range(150)]
    model = language.train([t for t, _ in pairs], [k for _, k in pairs])
    rows = spark.createDataFrame([("sola tola mola la",), ("strik gurk",), ("12 !",), ("",), (None,)], "text string")
    got = [r.x for r in rows.coalesce(1).select(model.identify(F.col("text")).alias("x")).collect()]
    assert [r.lang for r in got] == ["aa", "bb", "und", "und", "und"]
    assert [r.accepted for r in got] == [True, True, False, False, False]
    assert language.train([], []).names == []


def test_toxic_sentences_are_found():
    rng = random.Random(1)
    clean = [". ".join(" ".join(rng.choices("the a of in tree house road".split(), k=8)) for _ in range(6)) for _ in range(400)]
    toxic = [t + ". the tree zorgling" + rng.choice("aeiou") + rng.choice("bdfgk") + " house" for t in clean[:200]]
    model = toxicity.train(toxic + clean[200:], [1] * 200 + [0] * 200)
    score, sentences = model.judge("A road. What a zorglingic house! The tree.")
    assert score > 0.7 and sentences == ["What a zorglingic house!"]
    assert model.judge(" ".join(clean) + ".")[0] < 0.5
    assert model.judge(None) == model.judge("") == (0.0, [])


def test_quality_learns_from_word_order(docs, spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices("the a of in tree house road".split(), k=60)) for _ in range(150)]
    bad = [" ".join(w for x in rng.choices("the a of in tree house road".split(), k=6) for w in [x] * 10) for _ in range(150)]
    vectors = quality.word_vectors(spark.createDataFrame([(t,) for t in good + bad], "text string"))
    x = quality.np.array([quality.pooled(vectors, t) for t in good + bad])
    y = quality.np.array([1] * 150 + [0] * 150)
    model = quality.train(vectors, x[::2], y[::2])
    assert ((model.logits(x[1::2]) > 0) == y[1::2]).mean() > 0.95
    assert all(0 <= r[0] <= 1 for r in docs.select(model.score(F.col("text"))).collect())


def test_article_without_page_furniture():
    page = """<title>T</title><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies, really.</div>
      <div id=post><h2>Head &amp; line</h2><p>First,  with\n a <b>bold</b> word, and more, much more text.<p>Second<script>x("</p>")</script>.</div>
      <div class=comments><p>I, for one, disagree, strongly, with all, of this, and that.</p></div><footer>f</footer>"""
    assert extract.main_blocks(page) == ["Head & line", "First, with a bold word, and more, much more text.", "Second."]
    assert extract.main_blocks("") == [] and extract.main_blocks("<div><p>cut of") == ["cut of"]


def test_short_closing_section_belongs_to_the_article():
    long = "".join(f"<p>Paragraph {i}, of some length, with commas, clauses, and more words to read on.</p>" for i in range(10))
    page = f"""<body><section>{long}</section><section><h2>Further on</h2><p>A middle part, short.</p><p>It has two.</p></section>
      <div><a href=x>Elsewhere</a> <a href=y>More pages</a></div><section><h2>End</h2><p>That was all.</p></section></body>"""
    assert extract.main_blocks(page)[10:] == ["Further on", "A middle part, short.", "It has two.", "End", "That was all."]


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(5)
    a = [f"v{rng.randrange(9999)}" for _ in range(6000)]
    b = a[:4000] + [f"u{rng.randrange(9999)}" for _ in range(2000)]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b), " ".join(a[:1500]), "", None)], "a string, b string, part string, e string, n string")
    f = {c: fingerprint.fingerprint(F.col(c)) for c in rows.columns}
    got = rows.select(
        fingerprint.likeness(f["a"], f["b"]), fingerprint.containment(f["part"], f["a"]), fingerprint.likeness(f["e"], f["n"]), fingerprint.likeness(f["a"], f["e"])
    ).first()
    assert got[0] == pytest.approx(0.5, abs=0.08) and tuple(got[1:]) == (1.0, 1.0, 0.0)


def test_next_document_crosses_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "BUCKET_ROWS", 7)
    ids = random.Random(2).sample(range(1000), 60)
    found = fingerprint.with_next(spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string"), "text")
    down = sorted(ids, reverse=True)
    assert {r.doc_id: r.next_text for r in found.collect()} == {i: f"t{j}" for i, j in zip(down, down[1:] + down[:1])}


def test_rebalancing_moves_few_slots():
    rng = random.Random(4)
    sizes = {s: rng.randint(1, 1000) for s in range(shards.SLOTS)}
    first = shards.assign_slots(sizes, 8)
    grown = shards.assign_slots(sizes, 9, first)
    for placed, count in ((first, 8), (grown, 9)):
        totals = [sum(sizes[s] for s in placed if placed[s] == k) for k in range(count)]
        assert max(totals) - min(totals) <= 0.01 * sum(totals) / count
    assert sum(first[s] != grown[s] for s in first) < 0.2 * len(first)


def test_scores_match_counts(spark):
    texts = ["a b a b c", "a b d", "", None, "z"]
    got = {r.doc_id: r for r in ngram_lm.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    total, log = 9, ngram_lm.np.log
    assert got[1].log_score == pytest.approx(log(3 / total) + log(3 / 3) + log(0.4 * 1 / total), abs=1e-4)
    assert [got[i].n_words for i in range(5)] == [5, 3, 0, 0, 1] and got[2].mean_log_score is None


def backoff_scores(texts, ids=None):
    """Stupid-backoff scores by plain counting; texts of equal ``ids`` are one document."""
    split = [t.lower().split() for t in texts]
    single = Counter(w for t in split for w in t)
    pairs = [Counter(zip(t, t[1:])) for t in split]
    double, log, total = sum(pairs, Counter()), math.log, sum(single.values())
    if ids:
        pairs = [sum((p for p, other in zip(pairs, ids) if other == i), Counter()) for i in ids]
    return [
        sum(log(double[p] / single[p[0]]) if double[p] > own[p] else log(0.4 * single[p[1]] / total) for p in zip(t, t[1:])) + log(single[t[0]] / total)
        for t, own in zip(split, pairs)
    ]


@pytest.mark.parametrize("listed", [1, 40, 1 << 17])
def test_scores_keep_all_words_apart(spark, monkeypatch, listed):
    """However few words every task holds, and with words whose hashes start alike."""
    monkeypatch.setattr(ngram_lm, "LISTED", listed)
    found = {}
    for i in range(40000):
        start = int(hashing.words(hashing.codes_of(f"v{i}".encode()), ngram_lm._KINDS).hashes()[0]) >> 42
        if start in found:
            break
        found[start] = f"v{i}"
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, range(400, 0, -1), k=60)) for _ in range(40)]
    texts += [f"{found[start]} w1 " * 30, f"w1 v{i} w2", "w3 w4 w5 w6"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in ngram_lm.score_documents(rows).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(backoff_scores(texts), abs=1e-3)


@pytest.mark.parametrize("load", [50, 1 << 21])
def test_scores_know_texts_of_one_document(spark, monkeypatch, load):
    """Word pairs that only its own texts share are not found elsewhere, however the texts are cut up."""
    monkeypatch.setattr(ngram_lm, "LISTED", 1)
    monkeypatch.setattr(ngram_lm, "LOAD", load)
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(40)], k=20)) for _ in range(60)]
    ids = [i % 12 for i in range(60)]
    expected = Counter()
    for i, score in zip(ids, backoff_scores(texts, ids)):
        expected[i] += score
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in ngram_lm.score_documents(rows).collect()}
    assert {i: r.n_words for i, r in got.items()} == dict.fromkeys(range(12), 100)
    assert [got[i].log_score for i in range(12)] == pytest.approx([expected[i] for i in range(12)], abs=1e-6)


def test_scores_take_little_disk(spark):
    """Tasks exchange a few bytes for each word of the texts."""

    def exchanged():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f: os.path.getsize(f) for f in files if f.endswith(".data") and os.path.exists(f)}

    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(20000)]
    weights = list(itertools.accumulate(1 / (i + 10) for i in range(20000)))
    texts = [" ".join(rng.choices(vocabulary, cum_weights=weights, k=500)) for _ in range(1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    before = exchanged()
    assert sum(r.n_words for r in ngram_lm.score_documents(rows).collect()) == 500_000
    assert sum(size for f, size in exchanged().items() if f not in before) < 5 * 500_000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert ngram_lm.score_documents(none).count() == 0
    assert fingerprint.with_next(none, "text").count() == 0
    assert none.select(language.fit_language_model(none).identify(F.col("text"))).count() == 0
    no_labels = spark.createDataFrame([], "doc_id long, label int")
    assert none.select(toxicity.fit_toxicity_model(none, no_labels).score(F.col("text"))).count() == 0
    assert none.select(quality.fit_quality_model(none, no_labels).score(F.col("text"))).count() == 0


def test_names_that_only_sound_like_menus_stay():
    """A made-up page whose section names hold words that also name menus."""
    menu = "<a href=x>One</a> <a href=y>Two</a>"
    page = f"""<body><nav>{menu}</nav><article><h1>The Nile</h1><p>It is long, and super<wbr>cali<b>fragil</b>istic.</p>
    <section id="related-work"><p>Others went there, too.</p></section><section id=search-for-the-nile><p>They looked for it.</p></section>
    <p class="share-price">Shares rose.</p><div class="related-reading">{menu}</div><div class="ad">Buy!</div>
    <div class="comment-list"><p>First!</p></div><ul class="shareButtons"><li>Send</li></ul></article><footer>End</footer></body>"""
    assert extract.main_blocks(page) == [
        "The Nile", "It is long, and supercalifragilistic.", "Others went there, too.", "They looked for it.", "Shares rose."
    ]
    assert extract.main_blocks(page.replace("article>", "div>")) == extract.main_blocks(page)


def test_samples_do_not_depend_on_file_order(spark):
    docs = spark.createDataFrame([(i, f"text {i % 90}") for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 as label")
    draws = [labelled_sample(d, labels, 300, 100).to_pylist() for d in (docs, docs.orderBy("text").repartition(7))]
    assert draws[0] == draws[1] and 200 < len(draws[0]) <= 300
