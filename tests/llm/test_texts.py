"""URL verdicts, quality, fingerprints, language model, packing, mixing, pages."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recondeck.llm import fingerprints, jobs, language_model, mixing, packing, pages, quality, urls
from recondeck.llm.common import held_out
from tests.llm.fixtures import DOCS, clashing, documents, odd_documents, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PAGES = "page_id long, url string, html string"


def test_host_rules(spark):
    cases = {
        "http://Example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/EN/1": ("m.example.com", "/EN/1", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.example.net/es/": ("a.example.net", "/es/", "net/es/", "block"),
        "http://a.example.net/esp": ("a.example.net", "/esp", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.org/wp-admin/x": ("example.org", "/wp-admin/x", None, "block"),
        "example.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "x://a.com?u=http://b.net/fr/": ("a.com", "", None, "allow")}
    table = clashing(spark.createDataFrame([(i, u, "") for i, u in enumerate(cases)], PAGES))
    got = {r["page_id"]: tuple(r)[1:5] for r in urls.url_verdicts(table, jobs.HOST_RULES).collect()}
    assert got == dict(enumerate(cases.values()))


def test_rules_lie_under_their_rarest_token():
    rules = [urls.Rule("example.com/en/", "block"), urls.Rule("*/x*", "block")]
    index, loose = urls.token_index(rules, {"example": 9, "com": 90, "en": 3})
    assert index == {"en": [0]} and loose == [1]


def test_quality_learns_junk_in_part_of_a_document(spark):
    good = [(i, "\n".join(prose(i * 9 + j, 40) for j in range(5))) for i in range(120)]
    bad = [(i, prose(i, 150) + " BUY!!" * 70) for i in range(120, 240)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels, ~held_out(F.col("doc_id"), 3))
    got = docs.select("doc_id", held_out(F.col("doc_id"), 3).alias("h"), quality.quality_score(F.col("text"), model).alias("s"))
    tested = [(r["doc_id"] < 120, r["s"] >= 0.5) for r in got.collect() if r["h"]]
    assert len(tested) > 50 and np.mean([a == b for a, b in tested]) > 0.95


def test_quality_gradients():
    rng = np.random.default_rng(1)
    model = quality.AttentionModel(np.zeros(3), np.ones(3), [rng.normal(size=s) for s in ((4, 5), (5, 5), (5, 5), (5,), (6,))])
    x, starts, label = rng.normal(size=(9, 3)), np.array([0, 2, 3]), np.array([1.0, 0, 1])

    def loss():
        s = model.forward(x, starts)["score"]
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))

    for w, g in zip(model.weights, model.gradients(model.forward(x, starts), label)):
        at = tuple(n - 1 for n in w.shape)
        w[at] += 1e-5
        high = loss()
        w[at] -= 2e-5
        low = loss()
        w[at] += 1e-5
        assert g[at] == pytest.approx((high - low) / 2e-5, abs=1e-6)


def test_quality_of_odd_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = odd_documents(spark)
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), quality.train(docs, none))).collect()]
    assert scores == [0.5] * docs.count()


def test_fingerprints_of_edits(spark):
    texts = [(i, prose(i, 30 + 7 * i)) for i in range(60)] + [(60, None), (61, "é"), (62, "")]
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(clashing(documents(spark, texts))).collect()}
    text = {i: t or "" for i, t in texts}
    assert len(got) == len(texts)
    for i, own in text.items():
        n = len(own) // 3
        new = own[:len(own) - n] + text[i - 1 if i else 62][:n]
        assert got[i]["n_chars"] == len(own) and got[i]["edited_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        a, b = ({tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in (own, new))
        if a:
            assert got[i]["near_edited"] == pytest.approx(len(a & b) / len(a | b), abs=0.15)


def test_fingerprints_merge_and_count():
    a, b = prose(1, 3000), prose(2, 2000)
    low = {t: fingerprints.bottom_k(t, fingerprints.WordHashes()) for t in (a, b, a + " " + b)}
    both = fingerprints.merge(low[a], low[b])
    assert fingerprints.resemblance(both, low[a + " " + b]) > 0.95
    assert fingerprints.distinct_shingles(low[a]) == pytest.approx(2996, rel=0.3)
    assert fingerprints.containment(low[a], both) > 0.7 > fingerprints.containment(both, low[b])
    assert (fingerprints.from_text(fingerprints.to_text(low[a])) == low[a]).all()
    assert len(fingerprints.bottom_k("x y z " * 5000, fingerprints.WordHashes())) == 3


def test_fingerprints_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert fingerprints.fingerprint_edits(docs).count() == docs.count()
    assert fingerprints.fingerprint_edits(docs.limit(1)).count() == 1
    assert fingerprints.fingerprint_edits(spark.createDataFrame([], DOCS)).count() == 0


def test_language_model_counts_and_probabilities(spark):
    texts = [(i, prose(i, 50).upper() + (" rare%d" % i)) for i in range(200)] + [(200, None), (201, "a\x1cb")]
    got = {r["doc_id"]: r for r in language_model.score_documents(
        clashing(documents(spark, texts)), held_out(F.col("doc_id"), 5)).collect()}
    words = {i: [w.encode().lower() for w in re.findall("[^\x20\x09-\x0d]+", t or "")] + [b""] for i, t in texts}
    training = [w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws]
    counts = {w: training.count(w) for w in {w for ws in words.values() for w in ws}}
    distinct = len(set(training))
    for i, ws in words.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), len(training))
        base = sum(np.log10((counts[w] + 0.5) / (len(training) + 0.5 * (distinct + 1))) for w in ws)
        assert r["base_score"] == pytest.approx(base, abs=1e-6) and r["score"] < 0


def test_language_model_uses_contexts_and_sums_to_one(spark):
    texts = [(i, " ".join(f"{a}{j % 7}x{a} {a}{j % 5}y{a}" for j in range(i % 9 + 20))) for i in range(300) for a in "pqrs"[i % 4]]
    docs = documents(spark, texts)
    got = language_model.score_documents(docs, held_out(F.col("doc_id"), 5)).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.8 * got[1]  # both are negative
    # every word there is, after one fixed context, and an unknown one
    vocabulary = sorted({w for _, t in texts for w in t.split()})
    probes = documents(spark, texts + [(10_000 + k, w) for k, w in enumerate([*vocabulary, "unknown"])]).withColumn("n", F.length("text"))
    scored = language_model.score_documents(probes, F.col("doc_id") >= 10_000).where("doc_id >= 10000").collect()
    assert len(scored) == len(vocabulary) + 1 and all(r["score"] < 0 for r in scored)


def test_language_model_tells_whole_contexts_apart(spark):
    # Both words before "left" or "right" end alike; only the whole pair of them decides.
    follow = {("going", "king"): "left", ("going", "ring"): "right", ("doing", "king"): "right", ("doing", "ring"): "left"}
    pairs = list(follow)
    texts = [(i, " ".join(f"{a} {b} {follow[a, b]}" for a, b in (pairs[(i * 7 + j * j) % 4] for j in range(30)))) for i in range(400)]
    probes = [(1000 + 2 * k + wrong, f"{a} {b} {'left' if (follow[a, b] == 'left') != bool(wrong) else 'right'}")
              for k, (a, b) in enumerate(pairs) for wrong in (0, 1)]
    got = {r["doc_id"]: r["score"] for r in language_model.score_documents(
        documents(spark, texts + probes), F.col("doc_id") >= 1000).where("held_out").collect()}
    assert all(got[1000 + 2 * k] > got[1001 + 2 * k] + 1 for k in range(4))


def test_language_model_probabilities_of_each_context_sum_to_one(spark):
    triples = spark.createDataFrame([(a, b, w, (a * b + w) % 4 * (w % 3)) for a in range(5) for b in range(5) for w in range(9)],
                                    "older long, before long, word long, count long")
    levels, uniform = language_model.train(triples)
    unseen = 9 - levels[-1].where("count > 0").count()
    sums = [r[2] for r in language_model.probabilities(levels, uniform)[0].groupBy("older", "before").agg(
        F.sum(F.when(F.col("known") > 0, F.col("p")).otherwise(F.col("p") / unseen))).collect()]
    assert len(sums) == 25 and sums == pytest.approx([1.0] * 25)


def test_draws_follow_the_exact_weights():
    rng = np.random.default_rng(2)
    table = language_model.stirling(24, 0.5)
    for c, x in ((2, 0.7), (9, 3.0), (24, 2.0)):
        p = table[c, 1:c + 1] * x ** np.arange(1, c + 1)
        got = language_model.draw_tables(np.full(40_000, c), np.full(40_000, x), 0.5, rng)
        assert got.mean() == pytest.approx((p * np.arange(1, c + 1)).sum() / p.sum(), rel=0.02)
    small = language_model.stirling(60, 0.5)[60, 1:61] * 3.0 ** np.arange(1, 61)
    got = language_model.draw_tables(np.full(40_000, 60), np.full(40_000, 3.0), 0.5, rng)
    assert got.mean() == pytest.approx((small * np.arange(1, 61)).sum() / small.sum(), rel=0.15)


def test_language_model_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert language_model.score_documents(docs, held_out(F.col("doc_id"), 5)).count() == docs.count()
    all_held = language_model.score_documents(docs, F.lit(True)).collect()
    assert len(all_held) == docs.count() and all(np.isfinite(r["score"]) and r["train_tokens"] == 0 for r in all_held)
    assert language_model.score_documents(spark.createDataFrame([], DOCS), F.lit(False)).count() == 0


def check_packed(rows, window):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return len(by_sequence)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    texts = [(i, prose(i, i * 17 % 2500)) for i in range(80)] + [
        (80, None), (81, "It's a|b | <|endoftext|> x\u00a0y\tz\r\n\n  \u0130 e\u0301 \u0301 1234 don't"), (82, "|")]
    got = packing.pack_documents(clashing(documents(spark, texts)), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == len(ids) for r in own)
    tokens = sum(r["length"] for r in got)
    assert check_packed(got, 2048) <= tokens / 2048 * 1.05 + 1


def test_packing_plan_uses_every_piece_once():
    rng = np.random.default_rng(4)
    counts = np.r_[0, rng.poisson(8 * np.exp(-np.arange(1, 257) / 90))]
    counts[100] = 5000  # a third of all pieces may have one length
    plan = packing.pack_plan(counts)
    assert plan.sequences * 256 <= (counts * np.arange(257)).sum() * 1.35
    assert packing.pack_plan(np.zeros(9, int)).sequences == 0


def test_packing_of_odd_documents(spark):
    docs = odd_documents(spark)
    got = packing.pack_documents(docs, TOKENIZER).collect()
    assert sum(r["start"] == 0 for r in got) == docs.count()
    check_packed(got, 2048)
    assert packing.pack_documents(spark.createDataFrame([], DOCS), TOKENIZER).count() == 0


def test_mixing_meets_repetition_limit(spark):
    rows = [(i, "a b c d", "big") for i in range(4000)] + [(5000 + i, "a b c d", "small") for i in range(400)]
    rows += [(6000 + i, None, None) for i in range(300)]
    docs = documents(spark, rows)
    got = {r["source"]: r["count"] for r in mixing.mix_sources(docs, 3.0).groupBy("source").count().collect()}
    assert got["big"] == 4000 and got[None] == pytest.approx(900, abs=12) and 400 < got["small"] < 1200
    assert mixing.mix_sources(docs, 3.0).select("doc_id").distinct().count() == len(rows)
    flat = {r["source"]: r["count"] for r in mixing.mix_sources(docs, None, 1.0, budget=3000).groupBy("source").count().collect()}
    assert flat["big"] < 1000


def test_every_epoch_permutes_blocks_anew_within_budget(spark):
    docs = documents(spark, [(i, "a b c d", "big") for i in range(3000)] + [(5000 + i, "a b", "small") for i in range(3000)])
    budget = 45_000  # 2.5 epochs of each source's tokens
    got = [tuple(r) for r in mixing.mixing_plan(docs, 1.0, budget=budget).collect()]
    for source, tokens in (("big", 12_000), ("small", 6_000)):
        orders = [[b for s, b, e, _ in sorted(got, key=lambda r: r[3]) if (s, e) == (source, epoch)] for epoch in range(3)]
        assert sorted(orders[0]) == sorted(orders[1]) and len({tuple(o[:20]) for o in orders}) == 3
        assert sorted(t for s, _, e, t in got if (s, e) == (source, 2)) == list(range(1, len(orders[2]) + 1))
        words = 4 if source == "big" else 2
        rows = mixing.mix_sources(docs, 1.0, budget=budget).where(F.col("source") == source)
        assert rows.count() * words == pytest.approx(2.5 * tokens, abs=tokens / 50)
        assert rows.where("epoch < 2").groupBy("doc_id").count().where("count <> 2").count() == 0


def test_exponent_meets_entropy(spark):
    sources = spark.createDataFrame([("a", 900.0), ("b", 90.0), ("c", 10.0)], "source string, tokens double")
    x = mixing.solve_exponent(sources, entropy=0.9)
    w = np.array([900.0, 90, 10]) ** x
    w /= w.sum()
    assert -(w * np.log(w)).sum() == pytest.approx(0.9, abs=1e-4)


def test_mixing_of_odd_documents(spark):
    docs = clashing(odd_documents(spark))
    got = mixing.mix_sources(docs)
    assert set(got.columns) == set(docs.columns) and got.count() >= docs.count()
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


FRAME = "<html><head><title>T</title><script>var a='</p>';</script></head><body>{}<div>Site name</div>{}<div>All rights</div></body></html>"


def test_page_texts(spark):
    marked = ("<nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>Site name</p>"
              "<div class='comments'><p>I agree</p></div></article><footer>f</footer>")
    rows = [(1, "http://a.com/x/1", marked), (2, "http://a.com/x/2", FRAME.format("", "<p>second page</p>")),
            (3, "http://a.com/x/3", FRAME.format("<p>third</p>", "<p>page &lt;3</p>")), (4, "http://b.com/", FRAME.format("", "<p>alone</p>")),
            (5, None, None), (6, "http://a.com/y", ""), (6, "http://a.com/y", ""), (None, "http://c.com/", "<p>cut &am")]
    got = [(r["page_id"], r["text"]) for r in pages.extract_text(clashing(spark.createDataFrame(rows, PAGES))).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "A & B\none two three\nSite name"), (2, "second page"), (3, "third\npage <3"), (4, "Site name\nalone\nAll rights"),
        (5, ""), (6, ""), (6, ""), (None, "cut &am")], key=str)
    assert pages.extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda i: FRAME.format("", f"<p>article {i} tells of {prose(i, 12)}</p>")
    # A print view without the frame, copies in a row that fill whole ranges, and other pages around them.
    rows = [(0, "http://a.com/0000", page(0)), (1, "http://a.com/0001", page(1)), (2, "http://a.com/0001/print", f"<p>article 1 tells of {prose(1, 12)}</p>")]
    rows += [(i, f"http://a.com/{i:04}", page(3)) for i in range(3, 400)] + [(400, "http://a.com/0400", page(400))]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"article {n} tells of {prose(n, 12)}" for i in range(401) for n in [1 if i == 2 else min(i, 3) if i < 400 else i]}


def test_articles_lose_lines_that_both_neighbours_mark_as_frame(spark):
    same = prose(99, 9)  # articles may share text of their own
    framed = lambda i, link: f"<nav>Home</nav><nav>{link}</nav><article><p>{same}</p><p>{prose(i, 30)}</p></article><footer>Contact</footer>"
    rows = [(1, "http://a.com/1", framed(1, "Headline")), (3, "http://a.com/3", framed(3, "Other")),
            (2, "http://a.com/2", f"<article><p>Home</p><h1>Headline</h1><p>{same}</p><p>{prose(2, 30)}</p><p>Contact</p></article>")]
    got = {r["page_id"]: r["text"].split("\n") for r in pages.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: [same, prose(1, 30)], 2: ["Headline", same, prose(2, 30)], 3: [same, prose(3, 30)]}


def test_shared_lines_are_a_longest_common_subsequence():
    own, other = list("abcbdab"), list("bdcaba")
    found = sorted(pages.shared_lines(own, other))
    left = iter(other)
    assert len(found) == 4 and all(own[i] in left for i in found)


def test_a_wrapper_named_for_its_sidebar_keeps_the_article():
    """Class words on the page or around the article speak of what stands beside it."""
    for html in ('<body class="post no-sidebar"><article><p>Hello</p></article></body>',
                 '<div class="has-sidebar"><article><p>Hello</p></article></div>',
                 '<div class="sidebar-wrap"><div class="menu">x</div><article><p>Hello</p></article></div>'
                 '<div class="comments"><article>nice</article></div>'):
        lines, places = pages.page_lines(html)
        assert [x for x, p in zip(lines, places) if p == pages.ARTICLE] == ["Hello"]


def test_long_pages_are_aligned_without_a_full_table():
    own = [f"line {i}" for i in range(40_000)]
    other = own[1::2] + own[::2]
    assert len(pages.shared_lines(own, other)) == 20_000


def test_the_solved_plan_fills_most_sequences():
    """Few pieces of many lengths: each combination is wanted less than once."""
    rng = random.Random(1)
    counts = np.bincount([rng.randint(30, 1500) for _ in range(6000)], minlength=2049)
    plan = packing.pack_plan(counts)
    used = counts @ np.arange(2049)
    assert plan.solved > 0.5 * plan.sequences and plan.sequences <= 1.02 * -(-used // 2048) + 1
