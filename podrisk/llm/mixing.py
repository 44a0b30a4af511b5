"""Mix documents so that each domain makes up a target share of all words.

Documents belong to domains softly: a word-count classifier, learned from labelled
texts, gives the probability of every domain. Each document then gets a rate, the
number of times that it is to appear. The rates solve a least-squares problem, in
which the expected words of each domain must meet its target: projected gradient
steps move all rates at once and keep them from falling below zero. A step only needs
one sum per domain over the corpus.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.session import write_and_read

MAX_TRAINING_ROWS = 10_000
VOCABULARY = 2_000
SMOOTHING = 1.0
MAX_STEPS = 40
TOLERANCE = 1e-4
# Rates further below the highest count as so far below when copies are limited.
RATE_RANGE = 1000.0

log = logging.getLogger(__name__)


def words_of(text: str) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")


def learn_domains(labelled: DataFrame, domains: list[str], vocabulary: int = VOCABULARY) -> DataFrame:
    """The log probability of each frequent word by domain: ``word, weights``.

    ``labelled`` has ``text`` and ``domain``. The result has at most ``vocabulary`` rows.
    """
    words = labelled.select("domain", F.explode(words_of("text")).alias("word")).where("word <> ''")
    counts = [
        (F.count_if(F.col("domain") == d) + F.lit(SMOOTHING)).alias(f"n{i}")
        for i, d in enumerate(domains)
    ]
    frequent = write_and_read(
        words.groupBy("word")
        .agg(F.count("*").alias("n"), *counts)
        .orderBy(F.desc("n"), "word")
        .limit(vocabulary),
        "mix-words",
    )
    totals = frequent.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()
    weights = [F.log(F.col(f"n{i}") / F.lit(float(t or 1))) for i, t in enumerate(totals)]
    return frequent.select("word", F.array(*weights).alias("weights"))


def domain_probabilities(docs: DataFrame, model: DataFrame, n_domains: int) -> DataFrame:
    """``n_words`` and ``p``, the probability of every domain, by ``doc_id`` and ``text_hash``.

    A text without known words belongs to all domains alike.
    """
    # The hash is taken first: beside the explode it would run over the whole text for every word.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("words"))
    # There is always a word, if an empty one. A plain explode would split again to check that.
    words = hashed.select("doc_id", "text_hash", F.explode_outer("words").alias("word"))
    scores = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(n_domains)]
    names = [F.col(f"s{i}") for i in range(n_domains)]
    odds = [F.exp(s - F.array_max(F.array(*names))) for s in names]
    return (
        # The model has a fixed number of rows at most.
        words.join(F.broadcast(model), "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(F.count_if(F.col("word") != "").alias("n_words"), *scores)
        .select("doc_id", "text_hash", "n_words", F.array(*odds).alias("odds"))
        .withColumn("p", F.expr("transform(odds, x -> x / aggregate(odds, 0D, (a, b) -> a + b))"))
        .drop("odds")
    )


def rate_after(steps: list[list[float]]) -> Column:
    """A document's rate: 1, changed by each step in turn and never below zero."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    return F.aggregate(
        moves,
        F.lit(1.0),
        lambda rate, step: F.greatest(
            F.lit(0.0),
            rate
            - F.aggregate(
                F.zip_with("p", step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
            ),
        ),
    )


def fit_rates(soft: DataFrame, targets: list[float]) -> Column:
    """The rate of each row of ``soft`` (``n_words, p``) that brings the domains to ``targets``.

    Residuals are weighted by the domains' present shares, and rates by their words. A
    gradient step of length one can then never overshoot. Domains without any words
    are left out, and the others share their targets.
    """

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("n_words") * F.col("p")[i]) for i in range(len(targets))]
        return [float(x or 0) for x in soft.agg(*sums).first()]

    now = totals(F.lit(1.0))
    all_words = sum(now) or 1.0
    present = [x / all_words for x in now]
    reachable = sum(t for t, s in zip(targets, present, strict=True) if s > 0) or 1.0
    wanted = [t / reachable if s > 0 else 0.0 for t, s in zip(targets, present, strict=True)]
    steps: list[list[float]] = []
    shares = present
    while len(steps) < MAX_STEPS:
        missed = [a - b for a, b in zip(shares, wanted, strict=True)]
        if max(map(abs, missed)) < TOLERANCE:
            break
        steps.append([m / s if s > 0 else 0.0 for m, s in zip(missed, present, strict=True)])
        shares = [x / all_words for x in totals(rate_after(steps))]
    return rate_after(steps)


def document_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """How often each document is to appear so that the domains meet their targets.

    ``labelled`` has ``doc_id`` and ``domain``; the classifier learns from at most
    ``max_training_rows`` of its documents that are in a domain of ``targets``, picked by
    a hash of the id. Only the proportions of the targets count.

    Returns ``doc_id, text_hash, n_words, domains, rate``: a map of each domain's
    probability, and the rate. Rows that repeat an id and text share one result, whose
    ``n_words`` counts them all. Null and empty texts have no words and belong to all
    domains alike. Only ``doc_id`` and ``text`` are read. No documents give no rows.
    """
    domains = sorted(targets)
    picked = (
        labelled.select("doc_id", "domain")
        .where(F.col("domain").isin(domains))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    # At most max_training_rows ids are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    model = learn_domains(texts, domains)
    soft = write_and_read(domain_probabilities(docs, model, len(domains)), "mix-domains")
    rate = fit_rates(soft, [float(targets[d]) for d in domains])
    names = F.array(*[F.lit(d) for d in domains])
    return soft.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.map_from_arrays(names, "p").alias("domains"),
        rate.alias("rate"),
    )


def limited_scale(
    rates: DataFrame, targets: dict[str, float], high: float, most_copies: float
) -> tuple[float, dict[str, float]]:
    """The scale at which rates kept from 1 to ``most_copies`` come closest to ``targets``.

    Also gives the shares that the domains then reach. Rates are summed up in steps of
    one percent, so few rows are collected.
    """
    domains = sorted(targets)
    percent = F.round(100 * F.log(F.greatest(F.col("rate") / high, F.lit(1 / RATE_RANGE)))).cast("int")
    sums = [F.sum(F.col("n_words") * F.col("domains")[d]) for d in domains]
    groups = [
        (math.exp(step / 100), words)
        for step, *words in rates.groupBy(percent.alias("step")).agg(*sums).collect()
    ]
    present = [sum(words[i] for _, words in groups) > 0 for i in range(len(domains))]
    reachable = sum(targets[d] for d, p in zip(domains, present, strict=True) if p) or 1.0
    wanted = [targets[d] / reachable if p else 0.0 for d, p in zip(domains, present, strict=True)]

    def shares(scale: float) -> list[float]:
        totals = [0.0] * len(domains)
        for rate, words in groups:
            copies = min(max(rate * scale, 1.0), most_copies)
            totals = [t + copies * w for t, w in zip(totals, words, strict=True)]
        return [t / (sum(totals) or 1.0) for t in totals]

    def missed(scale: float) -> float:
        return sum((a - b) ** 2 for a, b in zip(shares(scale), wanted, strict=True))

    tried = [math.exp(i / 50) for i in range(math.ceil(50 * math.log(RATE_RANGE * most_copies)) + 1)]
    best = min(tried, key=missed)
    return best / high, dict(zip(domains, shares(best), strict=True))


def mix_documents(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most_copies: float = 4.0
) -> DataFrame:
    """``docs`` with rows repeated so that the domains meet ``targets``; all columns stay.

    Every document appears at least once. Rates are scaled up until the lowest is 1. If
    another document would then appear more than ``most_copies`` times on average, the
    copies are limited to that, the domains come as close to the targets as they can,
    and the shares reached are logged as a warning. The fraction of a rate decides by a
    hash of the id whether the document appears once more.
    """
    rates = write_and_read(document_rates(docs, labelled, targets), "mix-rates")
    low, high = rates.agg(F.min("rate"), F.max("rate")).first()
    scale = 1 / low if low else 1.0
    if high and (not low or high > most_copies * low):
        scale, reached = limited_scale(rates, targets, high, most_copies)
        log.warning("With at most %g copies the shares of all words are %s, not %s", most_copies, reached, targets)
    chance = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    wanted = F.greatest(F.lit(1.0), F.least(F.lit(float(most_copies)), F.col("rate") * scale))
    copies = F.floor(wanted + chance + 1e-9).cast("int")
    counted = rates.select(
        F.col("doc_id").alias("rate_id"), F.col("text_hash").alias("rate_hash"), copies.alias("copies")
    )
    # Packed, so that no column of the documents can clash with those of the rates.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("rate_id")) & (F.xxhash64("document.text") == F.col("rate_hash"))
    return (
        rows.join(counted, same)
        .select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("document.*")
    )
