"""Corpus operators on small texts made up for the tests, against brute-force versions.

Every operator also gets the same odd rows: nulls, empty texts, repeats and extra columns.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podrisk.llm import (
    bpe,
    components,
    fingerprints,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    substring_dedup,
    url_filter,
)

SCHEMA = "doc_id long, text string, size int, ids string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id"), (6, "x " * 3000)]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def table(spark, rows):
    return spark.createDataFrame([(i, t, 0, "other") for i, t in rows], SCHEMA)


def prose(seed, n=200):
    """Made-up words with a few frequent ones."""
    rng = random.Random(seed)
    return [rng.choice(["the", "of"]) if rng.random() < 0.2 else f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_shards_are_even_and_keep_equal_texts(spark):
    rows = [(i, " ".join(prose(i % 150, 20 + i % 50))) for i in range(300)] + ODD
    out = sharding.assign_shards(table(spark, rows), 4).collect()
    assert len(out) == len(rows)
    shards = {}
    for r in out:
        shards.setdefault(r.shard, []).append(r)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    of = {r.doc_id: r.shard for r in out}
    assert all(of[i] == of[i + 150] for i in range(7, 150))
    loads = [sum(r.size for r in m) for m in shards.values()]
    assert max(loads) - min(loads) < 0.05 * max(loads)
    assert sharding.assign_shards(table(spark, []), 4).count() == 0


def test_repeated_passages_match_brute_force(spark):
    passage = prose("passage", 40)
    rows = [(10, prose(1) + passage), (11, passage + prose(2)), (12, prose(3)), (13, passage[:34])]
    rows = [(i, " ".join(w)) for i, w in rows] + ODD[:4] + ODD[6:]
    out = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table(spark, rows), 35).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert out[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (out[i].n_words, out[i].n_removed) == (len(w), len(gone))
    assert out[10].n_removed == 40 and out[13].n_removed == 0
    assert substring_dedup.remove_repeated_passages(table(spark, [])).count() == 0


def test_a_passage_in_half_of_all_texts_spreads_over_the_groups(spark, monkeypatch):
    passage = prose("common", 60)
    shared = lambda i: [f"before{i}", *passage, f"after{i}"] if i % 2 else []
    rows = [(i, " ".join(prose(i, 30) + shared(i) + prose(f"end {i}", 20))) for i in range(400)]
    monkeypatch.setattr(substring_dedup, "GROUP_WINDOWS", 1 << 10)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 1 << 14)
    found = substring_dedup.remove_repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {i: 60 * (i % 2) for i in range(400)}

    docs = table(spark, rows).selectExpr("xxhash64(doc_id, text) AS row_key", "text").coalesce(1)
    sketch = spark.sparkContext.broadcast(substring_dedup.repeated_cells(docs, 35, 1, 22))
    sent = docs.mapInArrow(substring_dedup.suspects(35, sketch, 1, 22, 16),
                           "group int, first binary, second binary, row_key binary, at binary")
    windows = {r.group: r.n for r in sent.selectExpr("group", "length(row_key) div 8 AS n").groupBy("group").agg(
        F.sum("n").alias("n")).collect()}
    assert len(windows) == 16 and max(windows.values()) < 2 * sum(windows.values()) / 16


def test_near_duplicates_are_linked_and_others_are_not(spark):
    base = prose("base", 300)
    copies = [(20 + i, base[: 40 * i + 20] + ["changed"] + base[40 * i + 21 :]) for i in range(6)]
    half = base[:150] + prose("half", 150)
    rows = [(i, " ".join(w)) for i, w in [(10, base), *copies, (30, half), (31, prose("far", 300))]]
    out = near_dedup.near_duplicate_classes(table(spark, rows + ODD))
    classes = {r.doc_id: r.class_id for r in out.collect()}
    assert {classes[i] for i in (10, *range(20, 26))} == {10}
    assert classes[30] == 30 and classes[31] == 31 and classes[4] == 4
    kept = near_dedup.keep_one_of_each_class(table(spark, rows + ODD))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 10, 30, 31]
    assert near_dedup.near_duplicate_classes(table(spark, [])).count() == 0


def test_copies_that_repeat_a_line_are_linked(spark):
    texts = [" ".join(prose(f"text {i}")) for i in range(12)]
    line = "\n" + " ".join(f"line{i}" for i in range(7))
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t + line * 100) for i, t in enumerate(texts)]
    out = near_dedup.near_duplicate_classes(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in out} == {i: i % 100 for i, _ in rows}


def test_signatures_estimate_probability_jaccard():
    keys = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F)
    left, right = keys[:150], keys[50:] | np.uint64(1) << near_dedup.HASH_BITS
    both = near_dedup.signatures(np.append(left, right), np.ones(300, int), 2, 4000)
    assert abs((both[0] == both[1]).mean() - 0.5) < 0.05


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["class"] for r in found if r.node <= 20} == {0}
    assert {r["class"] for r in found if r.node > 100} == {100}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_tokens_equal_the_library_and_decode_back(spark):
    from tokenizers import Tokenizer

    texts = ["aaaa aaaaaaa", "It's 12,5  €\n\n ü 漢字 \U0001f600", "a<|endoftext|> b", "Ᲊ ꟝ \U00033400x"]
    rows = list(enumerate([*texts, " ".join(prose(1))], 10)) + ODD
    out = bpe.decode(bpe.encode(table(spark, rows), TOKENIZER), TOKENIZER, into="back").collect()
    library = Tokenizer.from_file(TOKENIZER)
    for r in out:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_quality_rules_measure_and_judge(spark):
    good = " ".join(prose(5, 80))
    rows = [(10, good), (11, "spam ham " * 30), (12, "\n".join(["a line of words", "x"] * 2)), (13, good.replace(" ", "$$ "))]
    out = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, rows + ODD)).collect()}
    assert out[10].kept and not out[13].kept and not out[1].kept
    assert out[11].base_failed and out[11].n_repeat_words == 60
    assert (out[12].n_dup_lines, out[12].n_words, out[12].n_repeat_words) == (2, 10, 10)


def test_quality_model_learns_and_scores(spark):
    good = [(i, " ".join(prose(i, 60))) for i in range(100)]
    bad = [(100 + i, " ".join(prose(i, 30)).upper() + " !!" * 9) for i in range(100)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(0, 200, 2)], "doc_id long, label int")
    docs = table(spark, good + bad)
    trees = quality_model.train(docs, labels)
    scores = docs.select("doc_id", quality_model.quality_score(trees).alias("s")).collect()
    assert all((r.s > 0.5) == (r.doc_id < 100) for r in scores)
    odd = table(spark, ODD).select(quality_model.quality_score(trees).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert quality_model.predict(quality_model.train(docs, labels.limit(0)), np.zeros((1, 12)))[0] == 0.5


def test_fingerprints_count_differing_paragraphs(spark):
    lines = [" ".join(prose(i, 8)) for i in range(900)]
    rows = [("\n".join(lines[:n]), "\n".join(lines[k : n + k])) for n, k in [(5, 1), (400, 90), (3, 3)]]
    docs = spark.createDataFrame([*rows, (None, ""), ("a", None)], "text string, other string")
    out = fingerprints.compare_versions(docs.selectExpr("*", "text AS own"), "text", ["other"]).collect()
    found = {r.own: r for r in out}
    for text, other in rows:
        a, b = set(text.split("\n")), set(other.split("\n"))
        assert found[text].other_likeness == pytest.approx(len(a & b) / len(a | b))
    assert found[None].other_likeness == 1 and found[None].fingerprint == found[None].other_fingerprint
    assert found["a"].other_likeness == 0


def test_fingerprints_of_odd_tables(spark):
    only_texts = spark.createDataFrame([("one\ntwo", "one\ntwo"), ("one\ntwo", "one\ntwo"), (None, None)], "text string, v string")
    out = fingerprints.compare_versions(only_texts, "text", ["v"])
    assert out.columns == ["fingerprint", "v_fingerprint", "v_likeness"]
    assert [r.v_likeness for r in out.collect()] == [1, 1, 1]
    clashing = spark.createDataFrame([("a\nb", "b", 1, 2, 3)], "text string, v string, row int, texts int, found int")
    (row,) = fingerprints.compare_versions(clashing, "text", ["v"]).collect()
    assert (row.row, row.texts, row.found, row.v_likeness) == (1, 2, 3, 0.5)
    assert fingerprints.compare_versions(only_texts.limit(0), "text", ["v"]).count() == 0


def test_fingerprints_keep_what_lies_around_a_change(spark):
    sentences = " ".join(" ".join(prose(i, 9)) + "." for i in range(12))
    texts = [sentences, "short one. And another.", "again " * 300, "somewhat extraordinary words here"]
    docs = spark.createDataFrame([(t, "new " + t) for t in texts], "text string, other string")
    out = fingerprints.compare_versions(docs.selectExpr("*", "text AS own"), "text", ["other"]).collect()
    found = {r.own: r.other_likeness for r in out}
    assert found[sentences] == pytest.approx(11 / 13)
    assert all(found[t] > 0.3 for t in texts[1:])


def test_secrets_by_form_and_by_structure():
    """All credentials here are made up."""
    import base64

    key = base64.b64encode(bytes([0x30, 37, 2, 1, 0, 4, 32]) + bytes(range(32))).decode()
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert secret_scan.find_secrets('é Token = "abc123"') == [("assign", 2, 17)]
    assert kinds("secret:pass AKIA" + "A1" * 8) == ["access"]
    assert kinds(f"x {key} y") == ["encoded_key"] and kinds(f"x {key[:-4]}AAAA{key} y") == []
    assert kinds(f"{header}.e30.c2ln") == ["signed_token"] and kinds("aaaaaaaaaaaa.bbb.ccc") == []


def test_keys_are_found_however_they_are_wrapped():
    """All keys here are made up."""
    import base64

    key = bytes([0x30, 0x81, 165, 2, 1, 0, 4, 0x81, 159]) + bytes(range(159))
    part = lambda data: len(data).to_bytes(4, "big") + data
    ssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(bytes(51)) + part(bytes(range(140)))
    found = lambda text: [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "encoded_key"]
    for data in (key, ssh):
        code = base64.b64encode(data).decode()
        for line_break in ("\n", "\r\n  ", "\\n", "\\r\\n", "\\\\n"):
            for width in (16, 64, 76):
                wrapped = line_break.join(code[i : i + width] for i in range(0, len(code), width))
                assert found(f"the key{line_break}{wrapped}{line_break}and more") == [wrapped]
            file = line_break.join(["-----BEGIN PRIVATE KEY-----", wrapped, "-----END PRIVATE KEY-----"])
            assert found(f'{{"key": "{file}{line_break}"}}') == [file]
    assert found(f"x {key.hex().upper()} y") == [key.hex().upper()]
    assert "hex" not in [kind for kind, _, _ in secret_scan.find_secrets(key.hex().upper())]
    assert found("MAXIMUMMAXIMUMMAXIMUM\n" * 9) == []
    assert secret_scan.possible(secret_scan.pa.array([key.hex().upper(), "plain"])) == [0]


def test_redaction_keeps_rows_and_columns(spark):
    docs = table(spark, [(10, "password=hunter22 and more")] + ODD)
    out = secret_scan.redact_secrets(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert out.where("doc_id = 10").first().text == "[SECRET] and more"


def test_url_rules_match_brute_force(spark):
    rules = [("com/", "allow"), ("a.com/en/", "block"), ("www.a.com/en/", "allow"), ("net/es/", "block")]
    urls = ["http://WWW.a.com/en/1", "https://b.a.com/en/x/", "http://a.com", "http://x.net/es/?q=/", "http://bad.org/", "none", None]
    urls += [f"http://h{i}.org/p{i}/" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    banned = spark.createDataFrame([("bad.org",), (None,)] + [(f"h{i}.org",) for i in range(0, 300, 3)], "host string")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), banned).collect()}
    assert [(out[i].rule, out[i].verdict) for i in range(7)] == [
        ("www.a.com/en/", "allow"), ("a.com/en/", "block"), (None, "allow"), ("net/es/", "block"),
        (None, "block"), (None, "allow"), (None, "allow"),
    ]
    assert all((out[7 + i].verdict == "block") == (i % 3 == 0) for i in range(300))


def test_url_filters_stay_small_beside_many_other_keys(spark):
    keys = spark.range(200_000).selectExpr("CAST(id AS string) AS key", "id < 5 AS listed")
    cascade = url_filter.Cascade(keys)
    assert sum(map(len, cascade.filters)) < 200
    assert keys.where(cascade.lists(keys.key) != keys.listed).count() == 0


def test_mixing_meets_its_targets(spark):
    words = {"en": "the cat sat", "de": "der hund lief"}
    rows = [(i, " ".join([words["en" if i % 4 else "de"]] * 5)) for i in range(80)]
    labels = spark.createDataFrame([(i, "en" if i % 4 else "de") for i in range(40)], "doc_id long, domain string")
    rates = mixing.document_rates(table(spark, rows + ODD[:3]), labels, {"en": 1, "de": 1}).collect()
    total = {d: sum(r.rate * r.n_words * r.domains[d] for r in rates) for d in words}
    assert total["en"] == pytest.approx(total["de"], rel=0.01)
    mixed = mixing.mix_documents(table(spark, rows), labels, {"en": 1, "de": 1})
    assert mixed.select("doc_id").distinct().count() == 80 and mixed.count() == pytest.approx(120, abs=2)


def test_mixing_keeps_every_document_beside_a_rare_language(spark, caplog):
    words = {"en": "the cat sat", "es": "el gato duerme"}
    rows = [(i, " ".join([words["en" if i % 50 else "es"]] * 5)) for i in range(200)]
    labels = spark.createDataFrame([(i, "en" if i % 50 else "es") for i in range(200)], "doc_id long, domain string")
    mixed = mixing.mix_documents(table(spark, rows), labels, {"en": 1, "es": 1})
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {i: 1 if i % 50 else 4 for i in range(200)}
    assert "'es': 0.07" in caplog.text


def test_mixing_takes_any_column(spark):
    docs = spark.createDataFrame([(i, "the cat", 1, 2, 3, 4, 5) for i in range(4)],
                                 "doc_id long, text string, copies int, copy int, rate_id int, rate_hash int, document int")
    labels = spark.createDataFrame([(0, "en")], "doc_id long, domain string")
    mixed = mixing.mix_documents(docs, labels, {"en": 1})
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == sorted(map(tuple, docs.collect()))
    assert mixing.mix_documents(docs.limit(0), labels, {"en": 1}).count() == 0


def test_different_texts_with_one_id_stay(spark):
    a, b, c = (" ".join(prose(f"same id {i}", 60)) for i in range(3))
    rows = [(1, a), (1, b), (1, b), (2, c), (0, a + " more"), (3, None), (3, "")]
    kept = near_dedup.keep_one_of_each_class(table(spark, rows)).collect()
    assert len(kept) == 5
    assert {(r.doc_id, r.text) for r in kept} == {(0, a + " more"), (1, b), (2, c), (3, None), (3, "")}


def test_long_runs_are_scanned_in_linear_time():
    """The run of digits is made up and holds no secret beyond its form."""
    import time

    start = time.process_time()
    assert [k for k, _, _ in secret_scan.find_secrets("0123456789abcdef" * 60_000)] == ["hex"]
    assert time.process_time() - start < 20


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_long_words_are_merged_like_short_ones(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        coder = bpe.ByteBpe(file.read())
    rng = random.Random(2)
    words = ["".join(rng.choice("acgtü") for _ in range(n)) for n in (3000, 5, 400, 1)] + ["a" * 999]
    expected = coder.merge(words)
    monkeypatch.setattr(bpe, "LONG_WORD", 100)
    ids, counts = coder.merge(words)
    assert ids.tolist() == expected[0].tolist() and counts.tolist() == expected[1].tolist()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_repeated_pieces_are_split_and_encoded_once(monkeypatch):
    """The texts mix white space of all kinds, signs and a special token at random."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    coder = bpe.ByteBpe(library.to_str())
    rng = random.Random(5)
    signs = [*"  \n\t\r\x1c\x85\xa0\u2003\u3000ab1\u0663'.\u00e9\u6f22", "'s", "the", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(20))) for _ in range(3000)]
    split = []
    monkeypatch.setattr(coder, "words", lambda pieces, check, f=coder.words: split.extend(pieces) or f(pieces, check))
    ids, counts = coder.encode(pa.array(texts * 2))
    assert len(split) == len(set(split)) and sum(map(len, split)) < sum(map(len, texts))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode(t, add_special_tokens=False).ids for t in texts * 2]
