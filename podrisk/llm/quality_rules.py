"""Rule-based quality filter: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that for with as on "
    "der die das und zu den mit von ist für auf "
    "le la les de des et en un une que pour dans "
    "el los las del y por con para una"
).split()


class Rule(NamedTuple):
    """A text passes when ``measure / per`` lies from ``least`` to ``most``."""

    measure: str
    per: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("word_chars", "n_words", least=2.0, most=15.0),
    Rule("n_symbols", "n_words", most=0.2),
    Rule("n_exclamations", "n_words", most=0.3),
    Rule("n_stop_words", "n_words", least=0.01),
    Rule("n_dup_lines", "n_lines", most=0.3),
)

# Texts that fail whatever the table says: too short, or over a fifth of the words
# in passages of five words that the text repeats.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Each step may use the measures of the steps before it.
WORD = r"[^\\x20\\x09-\\x0D]"
STEPS = (
    {
        "words": rf"regexp_extract_all(body, '{WORD}+', 0)",
        "lines": rf"filter(split(body, '\\n'), line -> line RLIKE '{WORD}')",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_exclamations": "regexp_count(body, '!')",
    },
    {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_stop_words": f"size(filter(words, w -> w IN {tuple(STOP_WORDS)}))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "windows": """CASE WHEN size(words) > 5 THEN transform(sequence(0, size(words) - 5), i ->
            xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])) END""",
    },
    # Sorting brings equal windows together. Most texts have none and skip it.
    {
        "ordered": """CASE WHEN size(array_distinct(windows)) < size(windows)
            THEN array_sort(transform(windows, (h, i) -> struct(h, i))) END""",
    },
    {
        "repeated": """array_sort(transform(filter(ordered, (x, k) ->
            x.h <=> get(ordered, k - 1).h OR x.h <=> get(ordered, k + 1).h), x -> x.i))""",
    },
    # A window adds the words that the repeated window before it does not cover.
    {
        "n_repeat_words": """coalesce(aggregate(repeated, struct(-5 AS last, 0 AS n),
            (s, i) -> struct(i AS last, s.n + least(5, i - s.last) AS n), s -> s.n), 0)""",
    },
)
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_exclamations",
    "n_stop_words",
)


def rule_sql(rule: Rule) -> str:
    """The condition under which a text passes the rule; texts without ``per`` pass."""
    parts = [f"{rule.measure} >= {rule.least} * {rule.per}"]
    if rule.most != float("inf"):
        parts.append(f"{rule.measure} <= {rule.most} * {rule.per}")
    return "(" + " AND ".join(parts) + ")"


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every whole text and say whether it passes.

    Returns ``doc_id``, the measures of ``MEASURES`` as long, ``base_failed`` and
    ``kept``. A null text has no words and fails, like an empty one. Repeated rows
    are judged alike. Only ``doc_id`` and ``text`` are read. No documents give no rows.
    """
    step = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    for columns in STEPS:
        step = step.withColumns({name: F.expr(sql) for name, sql in columns.items()})
    return (
        step.select("doc_id", *[F.col(m).cast("long").alias(m) for m in MEASURES])
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", F.expr(" AND ".join(["NOT base_failed", *map(rule_sql, rules)])))
    )
