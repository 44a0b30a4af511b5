"""Corpus operators compared with plain Python over many small texts that the tests make up."""

import random
import re
import zlib
from collections import Counter, defaultdict

from podrisk.llm import near_dedup, quality_rules, secret_scan, sharding
from tests.llm.test_corpus_operators import ODD, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_equal_a_search_for_the_least_loaded(spark):
    """Groups above a fixed share of a shard are placed one by one, as in this small table."""
    rows = [(i, f"text {i % 40} " * (1 + (i % 40) ** 2)) for i in range(90)] + ODD
    sizes = Counter()
    for _, text in rows:
        sizes[text] += len((text or "").encode()) + 8
    loads = [0] * 3
    for size in sorted(sizes.values(), reverse=True):
        loads[loads.index(min(loads))] += size

    out = sharding.assign_shards(table(spark, rows), 3).collect()
    reached = Counter()
    for r in out:
        reached[r.shard] += r.size
    # Small groups are placed in bundles, so loads may differ by a few of them.
    assert max(abs(a - b) for a, b in zip(sorted(reached.values()), sorted(loads))) < 0.002 * sum(loads)
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == expected


def test_quality_measures(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "the", "é", "漢字", "#", "$$", "<|>", "x!", " ", " ", "\x1f"]
    gaps = [" ", " ", " ", "\n", "\n", "\t", "\r\n", "\x0b", "  "]
    rows = [(i, "".join(rng.choice(pieces[: rng.choice([3, 12])]) + rng.choice(gaps) for _ in range(rng.randrange(60))))
            for i in range(300)] + ODD
    out = defaultdict(list)
    for r in quality_rules.judge_quality(table(spark, rows)).collect():
        out[r.doc_id].append(tuple(r)[1:6] + (r.base_failed,))
        assert not (r.base_failed and r.kept)
    expected = defaultdict(list)
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        covered = {j for k, w in enumerate(windows) if count[w] > 1 for j in range(k, k + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected[i].append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(covered), failed))
    assert {i: sorted(v) for i, v in out.items()} == {i: sorted(v) for i, v in expected.items()}


def test_near_duplicates_equal_the_comparison_of_all_pairs(spark):
    """Edited copies on both sides of the threshold, and one sentence that all texts share."""
    rng, sentence = random.Random(7), prose("shared sentence", 12)
    texts = {}
    for origin in range(25):
        base = prose(f"origin {origin}", rng.randrange(40, 200))
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randrange(0, 8)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts[len(texts)] = words + sentence
    shingles = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = 0
    for a in texts:
        for b in range(a):
            common = len(shingles[a] & shingles[b])
            if common >= 0.8 * (len(shingles[a]) + len(shingles[b]) - common):
                links += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    out = near_dedup.near_duplicate_classes(table(spark, [(i, " ".join(w)) for i, w in texts.items()]))
    assert {r.doc_id: r.class_id for r in out.collect()} == {i: root(i) for i in texts}
    assert 25 < links < 25 * 15 and len({root(i) for i in texts}) > 25


def test_secrets_by_form_equal_a_plain_search():
    """Credentials put together at random for the test."""
    rng = random.Random(3)
    pieces = ["password", "Token", "apikey", "api_key", "SECRET", "paſſwd", "=", ": ", ' = "', "'", "AKIA", "A1B2C3D4", "0123abcd",
              "deadbeef", "x", "é", " ", "\n", "-", "hunter", "AKIAAKIA", "="]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    seen = Counter()
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = secret_scan.KINDS[:3]
        found = [(a, kinds.index(kind), b) for kind, a, b in secret_scan.find_secrets(text) if kind in kinds]
        assert found == sorted(expected), text
        seen.update(kind for _, kind, _ in found)
    assert min(seen[k] for k in range(3)) > 20
