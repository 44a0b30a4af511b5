"""Document fingerprints that tell how much two texts have in common.

A text is split into paragraphs where its content says so, so a change leaves the paragraphs
before and behind it equal. The paragraphs' digests are hashed into the cells of an invertible
Bloom lookup sketch, each into one cell of every table. A cell holds its digests combined by
exclusive or, so subtracting the sketches of two texts leaves only the paragraphs in which they
differ. Part of every digest is a check of the rest, which shows when a cell holds a single
digest. Taking that out of its other cells frees further ones.

The size of a sketch follows the number of paragraphs: they are dealt to groups that have
cells of their own. If some cells can't be emptied, the comparison is tried again with
eight times as many groups.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.session import write_and_read

# A paragraph ends with its line, a sentence or a long word.
PARAGRAPH_END = r"[.!?\n]| (?<=[^ \n]{13} )"
# Longer ones than this are cut into words, and these after so many characters.
PARAGRAPH_CHARS = 400
# The lowest bits of a digest are the check of the others.
CHECK_BITS = 24
CHECK = (1 << CHECK_BITS) - 1
# Three tables of eight cells, chosen by the highest bits.
TABLES = 3
CELL_BITS = 3
TABLE_CELLS = 1 << CELL_BITS
N_CELLS = TABLES * TABLE_CELLS
# Digests of one text that a group holds at most on average. Retries multiply the groups.
GROUP_SIZE = 4
RETRY_BITS = 3
RETRY_GROUPS = 1 << RETRY_BITS
# Bits between check and cells, which choose the group.
GROUP_BITS = 64 - TABLES * CELL_BITS - CHECK_BITS
# Peeling rounds of one attempt; what is left then counts as failed.
ROUNDS = 8


def checked(key: str) -> str:
    """A hash with its lowest bits replaced by a check of the others."""
    high = f"shiftrightunsigned({key}, {CHECK_BITS})"
    return f"(shiftleft({high}, {CHECK_BITS}) | (xxhash64({high}) & {CHECK}L))"


def paragraph_digests(text: str) -> Column:
    """The distinct digests of the paragraphs of a text column; none for null and empty texts."""
    words = rf"regexp_extract_all(p, '[^ ]{{1,{PARAGRAPH_CHARS}}}', 0)"
    cut = f"flatten(transform(ps, p -> CASE WHEN octet_length(p) > {PARAGRAPH_CHARS} THEN {words} ELSE array(p) END))"
    digests = f"""transform(array(split(coalesce({text}, ''), r'{PARAGRAPH_END}')), ps -> transform(
        CASE WHEN exists(ps, p -> octet_length(p) > {PARAGRAPH_CHARS}) THEN {cut} ELSE ps END, p -> xxhash64(p)))[0]"""
    return F.expr(f"array_distinct(array_remove({digests}, xxhash64('')))")


def cell_of(key: str, table: int) -> str:
    """The place of a digest within a table."""
    return f"(shiftrightunsigned({key}, {64 - CELL_BITS * (1 + table)}) & {TABLE_CELLS - 1})"


def peel(cells: str) -> str:
    """Take digests out of the cells of a difference: ``found`` of them, leaving ``cells``."""
    pure = f"""array_distinct(filter(s.cells, c ->
        c <> 0 AND (xxhash64(shiftrightunsigned(c, {CHECK_BITS})) & {CHECK}L) = (c & {CHECK}L)))"""
    freed = ", ".join(
        f"""CASE WHEN s.cells[{i}] = 0 OR array_contains(pure, s.cells[{i}]) THEN 0L ELSE aggregate(pure, s.cells[{i}], (c, k) ->
            CASE WHEN {cell_of("k", i // TABLE_CELLS)} = {i % TABLE_CELLS} THEN c ^ k ELSE c END) END"""
        for i in range(N_CELLS)
    )
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', {cells}, 'found', 0, 'ended', false), (s, r) ->
        CASE WHEN s.ended THEN s ELSE transform(array({pure}), pure -> CASE WHEN size(pure) = 0
            THEN named_struct('cells', s.cells, 'found', s.found, 'ended', true)
            ELSE named_struct('cells', array({freed}), 'found', s.found + size(pure), 'ended', false) END)[0] END)"""


def compare_sketches(digests: DataFrame, n_texts: int, attempt: int = 0) -> DataFrame:
    """Sketch every text of a row, and peel the differences of the first text from each other one.

    ``digests`` has ``row`` and ``texts``, an array of digests for each text. Gives, by row, the
    ``sketches`` of the texts as text, the ``found`` differences, and the ``failed`` groups that
    peeling did not empty. Later attempts take these as a further column of ``digests``, look
    at them alone and deal them to ``RETRY_GROUPS`` times as many groups each.
    """
    # A digest is counted in the sketch of its text, and in those of the differences it may
    # belong to: what two texts share cancels out there.
    versions = range(1, n_texts)
    own = [] if attempt else [[i] for i in range(n_texts)]
    parts = [[n_texts + i for i in versions], *([n_texts + i] for i in versions)]
    parts = [a + b for a, b in zip(own or [[]] * n_texts, parts, strict=True)]
    largest = "aggregate(texts, 0, (n, d) -> greatest(n, size(d)))"
    wanted = f"CAST(ceil(log2(greatest(1, {largest} / {GROUP_SIZE}))) AS INT)"
    mask = lambda n: f"shiftleft(1L, least({GROUP_BITS}, bits + {RETRY_BITS * n})) - 1"
    group = f"shiftrightunsigned(k, {CHECK_BITS})"
    failed = ["failed"] if attempt else []
    dealt = (
        # All of a row's digests are then in one task, so the sums below need no further shuffle.
        digests.repartition("row")
        .select("row", *failed, F.expr(wanted).alias("bits"), F.inline(F.arrays_zip("texts", F.lit(parts).alias("parts"))))
        .select("row", *failed, "bits", "texts", F.explode("parts").alias("part"))
        .select("row", *failed, "bits", "part", F.explode("texts").alias("k"))
        .withColumn("k", F.expr(checked("k")))
    )
    if attempt:
        dealt = dealt.where(f"array_contains(failed, named_struct('part', part, 'group', {group} & ({mask(attempt - 1)})))")
    dealt = dealt.select(
        "row", "part", F.expr(f"CASE WHEN part < {n_texts} THEN 0L ELSE {group} & ({mask(attempt)}) END").alias("group"),
        "k", *[F.expr(cell_of("k", t)).alias(f"t{t}") for t in range(TABLES)])
    cells = [
        F.expr(f"bit_xor(CASE WHEN t{i // TABLE_CELLS} = {i % TABLE_CELLS} THEN k ELSE 0L END)").alias(f"c{i}")
        for i in range(N_CELLS)
    ]
    groups = dealt.groupBy("row", "part", "group").agg(*cells).select(
        "row", "part", "group", F.array(*[f"c{i}" for i in range(N_CELLS)]).alias("cells"))
    peeled = groups.select(
        "row", "part", "group",
        F.expr(f"CASE WHEN part < {n_texts} THEN array_join(transform(cells, c -> hex(c)), ':') END").alias("sketch"),
        F.expr(f"CASE WHEN part >= {n_texts} THEN {peel('cells')} END").alias("p"),
    ).select("row", "part", "group", "sketch", "p.found", F.expr("exists(p.cells, c -> c <> 0)").alias("failed"))
    return peeled.groupBy("row").agg(
        F.array(*[F.expr(f"max(CASE WHEN part = {i} THEN sketch END)") for i in range(n_texts)]).alias("sketches"),
        F.array(*[F.expr(f"coalesce(sum(CASE WHEN part = {n_texts + i} AND NOT failed THEN found END), 0)")
                  for i in versions]).alias("found"),
        F.expr("collect_list(CASE WHEN failed THEN struct(part, group) END)").alias("failed"),
    )


def compare_digests(docs: DataFrame, own: str, versions: list[str]) -> DataFrame:
    """Replace columns of paragraph digests by fingerprints and likenesses; all other columns stay.

    ``own`` gives way to ``fingerprint``, and each version ``v`` to ``v_fingerprint`` and
    ``v_likeness``: the paragraphs that both texts have as a share of all, from 0 to 1. Two
    texts without paragraphs are alike. Existing columns with a new column's name go.
    """
    texts = [own, *versions]
    new = ["fingerprint", *(f"{v}_{x}" for v in versions for x in ("fingerprint", "likeness"))]
    others = docs.drop(*texts, *new).columns
    hashed = write_and_read(
        docs.select(
            F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others"),
            F.monotonically_increasing_id().alias("row"),
            F.array(*[F.col(f"`{t}`") for t in texts]).alias("texts"),
        ),
        "fingerprint-paragraphs",
    )
    first = write_and_read(compare_sketches(hashed.select("row", "texts"), len(texts)), "fingerprint-differences")
    compared, tried, attempt = first.select("row", "sketches", "found"), first, 1
    while not (failed := tried.where("size(failed) > 0").select("row", "failed")).isEmpty():
        left = hashed.select("row", "texts").join(failed, "row")
        tried = write_and_read(compare_sketches(left, len(texts), attempt), "fingerprint-differences")
        compared = compared.unionByName(tried.select("row", "sketches", "found"))
        attempt += 1
    if attempt > 1:
        total = [F.sum(F.col("found")[i]) for i in range(len(versions))]
        sketches = [F.max(F.col("sketches")[i]) for i in range(len(texts))]
        compared = compared.groupBy("row").agg(F.array(*sketches).alias("sketches"), F.array(*total).alias("found"))
    empty = ":".join("0" * N_CELLS)
    columns = []
    for i, version in enumerate(texts):
        written = F.expr(f"coalesce(sketches[{i}], '{empty}')")
        columns.append(written.alias(f"{version}_fingerprint" if i else "fingerprint"))
        if i:
            n, d = f"(size(texts[0]) + size(texts[{i}]))", f"coalesce(found[{i - 1}], 0)"
            share = f"CASE WHEN {n} = 0 THEN 1D ELSE ({n} - {d}) / ({n} + {d}) END"
            columns.append(F.expr(share).alias(f"{version}_likeness"))
    kept = [F.col(f"others.`{c}`") for c in others]
    # Rows without any paragraph are in no group.
    return hashed.join(compared, "row", "left").select(*kept, *columns)


def compare_versions(docs: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Fingerprint the column ``text`` and other versions of it, and compare each with it.

    The text columns give way to the columns that :func:`compare_digests` describes. All
    other columns and all rows stay, repeated ones too. Null texts count as empty. No
    documents give no rows.
    """
    return compare_digests(
        docs.withColumns({c: paragraph_digests(f"`{c}`") for c in (text, *versions)}), text, versions
    )
