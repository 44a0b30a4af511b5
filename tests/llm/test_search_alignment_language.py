"""Ranked search, token alignment and language identification on small texts made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from podrisk.llm import alignment, language_id, lexical_search

TOKENIZERS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, term string, block int, label string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id one"), (6, "x " * 3000)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "other", 0, "other") for i, t in rows], SCHEMA)


def ranked_by_hand(docs, items, size):
    """Every document scored against every item."""
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(low))
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n, length = sum(c > 0 for *_, c in counted), sum(c for *_, c in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, tf, c in counted:
            m = 75 + (25 * c * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in terms(text) if tf[t]
            )
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, k, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scores)[:size], 1)]
    return out


@pytest.mark.parametrize("at_once", [1, 100])
def test_search_matches_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(1)
    word = lambda: f"W{int(rng.paretovariate(0.7))}"
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(10, 700)] + ODD
    docs += [(900, docs[5][1]), (901, docs[5][1]), (902, "É-e Straße")]
    items = [(1, docs[5][1]), (2, "w1 w1 W2, w900000001"), (3, "é straße"), (4, None), (5, "unseen"), (6, "one"), (7, "x w3")]
    out = lexical_search.best_documents(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(ranked_by_hand(docs, items, 5), key=str)


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.best_documents(table(spark, []), items).count() == 0
    assert lexical_search.best_documents(table(spark, ODD), items.limit(0)).count() == 0


def test_trees_of_any_size_find_the_same(monkeypatch):
    rng = np.random.default_rng(3)
    times = rng.poisson(0.3, (3000, 12))
    penalty, weight = rng.integers(75, 200, 3000), rng.integers(1, 5000, 12)
    score = lexical_search.contribution(weight, times, penalty[:, None]).sum(axis=1)
    expected = sorted((-s, i) for i, s in enumerate(score.tolist()) if s > 0)[:9]
    for leaf in (1, 64, 5000):
        monkeypatch.setattr(lexical_search, "LEAF_ROWS", leaf)
        assert lexical_search.search(lexical_search.Tree(times, penalty, np.arange(3000)), weight, [], 9) == expected


def test_spans_match_comparing_every_pair():
    rng = np.random.default_rng(4)
    for _ in range(50):
        cuts = [np.append(np.flatnonzero(rng.random(60) < 0.4) + 1, 61) for _ in range(2)]
        cuts = [np.unique(c) for c in cuts]
        a, b = (np.diff(c, prepend=0) for c in cuts)
        group_a, group_b, left, right = alignment.align_spans(a, b)
        spans = [[(e - n, e) for n, e in zip(x, np.cumsum(x), strict=True)] for x in (a, b)]
        pairs = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        assert list(zip(left, right, strict=True)) == pairs
        shared = sorted(set(cuts[0]) & set(cuts[1]))
        assert group_a.tolist() == [int(np.searchsorted(shared, e)) for _, e in spans[0]]
        assert group_b.tolist() == [int(np.searchsorted(shared, e)) for _, e in spans[1]]


@pytest.mark.skipif(not all(map(os.path.exists, TOKENIZERS)), reason="needs tokenizer files")
def test_alignment_counts_pairs_over_all_documents(spark):
    texts = ["Unaligned tokenizers, 12 ways", "tokenizers meet tokenizers", "ü 漢字 \U0001f600 <|endoftext|>", "tab\tand  two", "a▁b"]
    rows = list(enumerate(texts, 10)) + ODD
    docs = table(spark, rows)
    groups = {r.text: r.groups for r in alignment.token_groups(docs, *TOKENIZERS).collect()}
    out = alignment.alignment_statistics(docs, *TOKENIZERS).collect()
    assert len(out) == len(rows) and groups["a▁b"] == groups[""] == ""
    both = alignment.Tokenizers(*TOKENIZERS)
    links = {}
    for text in groups:
        x = both.align([text or ""])
        links[text] = list(zip(x.a[x.links_a].tolist(), x.b[x.links_b].tolist(), strict=True))
        assert "".join(both.written_groups(x)) == groups[text]
    held = Counter(pair for _, text in rows for pair in set(links[text]))
    highest = {a: max(n for (c, _), n in held.items() if c == a) for a, _ in held}
    text_of = dict(rows)
    for r in out:
        own = links[text_of[r.doc_id]]
        assert (r.n_links, r.count_sum) == (len(own), sum(held[p] for p in own))
        assert r.n_best == sum(held[p] == highest[p[0]] for p in own)
        assert r.n_groups == (groups[text_of[r.doc_id]].count(";") + 1 if r.n_a else 0)
    assert alignment.alignment_statistics(table(spark, []), *TOKENIZERS).count() == 0


WORDS = {"en": "the and that with from".split(), "de": "der und nicht mit über".split(), "fr": "les été dans pour être".split()}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    names = sorted(WORDS)
    docs = [(i, " ".join(rng.choice(WORDS[names[i % 3]]) for _ in range(20 + i % 200))) for i in range(10, 460)]
    labels = spark.createDataFrame([(i, names[i % 3]) for i, _ in docs if i % 2] + [(11, None), (None, "en")], "doc_id long, language string")
    net = language_id.train(table(spark, docs + ODD), labels)
    out = table(spark, docs + ODD + [(7, "12 34 !?")]).select("doc_id", "text", language_id.language(net).alias("l")).collect()
    right = [r.l.language == names[r.doc_id % 3] for r in out if (r.doc_id or 0) >= 10 and r.doc_id % 2 == 0]
    assert np.mean(right) > 0.97 and all(0 <= r.l.score <= 1 for r in out)
    assert {r.l.language for r in out if r.text in (None, "", " \n\t ", "12 34 !?")} == {"und"}


def test_every_byte_of_a_long_text_counts_for_its_language():
    net = language_id.fit(
        np.array([list((" ".join(WORDS[n]) * 20).encode()[:256]) for n in WORDS], np.uint8).repeat(40, axis=0),
        [n for n in WORDS for _ in range(40)],
    )
    text = " ".join(WORDS["en"]) * 10 + " " + " ".join(WORDS["de"]) * 200
    p = language_id.probabilities(net, pa.array([text, None, ""]))
    assert net.languages[p[0].argmax()] == "de" and np.allclose(p[1:], p[1, 0])


def test_languages_without_labels(spark):
    net = language_id.train(table(spark, ODD), spark.createDataFrame([], "doc_id long, language string"))
    assert {r.l.language for r in table(spark, ODD).select(language_id.language(net).alias("l")).collect()} == {"und"}
