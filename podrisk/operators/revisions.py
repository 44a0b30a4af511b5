"""Contribution totals of every state that a date went through as its deliveries arrived.

A delivery changes few of the nodes that a date already has. So nodes are not computed anew for each
state: each value of a node is kept with the states in which it held, enters the totals at the first of them
and leaves them after the last. Rows grow with the lines delivered, not with lines times states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import exact
from podrisk.session import materialize

ROLE = ("kind", "pod", "asset", "bucket", "side", "price_asset")
SUMMED = ("delta", "gamma", "vega")


def held_values(found: Column) -> Column:
    """Which value held in which states, of the values that the deliveries give for one measure of a node.

    ``found`` is an array of ``file_rank, since, until, value``. In each state the value of the first file counts. Going
    through the files in order, a value takes those of its states that no earlier file has taken.
    """
    def span(since: Column, until: Column, *value: Column) -> Column:
        return F.struct(since.alias("since"), until.alias("until"), *value)

    def some(spans: Column) -> Column:
        return F.filter(spans, lambda s: s["since"] < s["until"])

    def take(done: Column, x: Column) -> Column:
        taken = F.transform(done["free"], lambda s: span(
            F.greatest(s["since"], x["since"]), F.least(s["until"], x["until"]), x["value"].alias("value")))
        free = F.flatten(F.transform(done["free"], lambda s: F.array(
            span(s["since"], F.least(s["until"], x["since"])), span(F.greatest(s["since"], x["until"]), s["until"]))))
        return F.struct(some(free).alias("free"), F.concat(done["held"], some(taken)).alias("held"))

    everything = F.array(span(F.array_min(F.transform(found, lambda x: x["since"])),
                              F.array_max(F.transform(found, lambda x: x["until"]))))
    nothing = F.array().cast("array<struct<since: int, until: int, value: double>>")
    start = F.struct(everything.alias("free"), nothing.alias("held"))
    return F.aggregate(F.array_sort(found), start, take, lambda done: done["held"])


def role_totals_by_state(tagged: DataFrame, states: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The contribution totals and reference prices of every state, as ``role_totals`` has them for a date.

    ``tagged`` are the nodes of each delivery, with ``as_of`` telling when it was current.
    """
    def given(measure: str, role: str) -> Column:
        value = F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value"))
        return F.when(F.col(role).isNotNull() & F.col(measure).isNotNull(), value)

    node = ["as_of", *ROLE, "underlier", "strategy", "ticker", "measure"]
    values = F.array_compact(F.array(*[given(m, "asset") for m in SUMMED], given("price", "price_asset")))
    found = tagged.select("*", F.inline(values)).select("as_of.*", *node[1:], "value")
    held = found.groupBy(*node).agg(F.collect_list(F.struct("file_rank", "since", "until", "value")).alias("found")).select(
        "as_of", *ROLE, "measure", F.inline(held_values(F.col("found"))))

    # Sums take what enters and leaves; the greatest price needs the states of each price, of which there are few.
    amount = exact(F.col("value"), cfg.measure_scale)
    change = lambda state, amount: F.struct(F.col(state).alias("state"), amount.alias("amount"))
    is_price = F.col("measure") == "price"
    changes = F.when(is_price, F.array(change("since", F.lit(None)))).otherwise(
        F.array(change("since", amount), change("until", -amount)))
    changed = materialize(
        held.select("*", F.inline(changes)).groupBy("as_of", *ROLE, "state", F.when(is_price, F.col("until")).alias("until")).agg(
            *[F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m) for m in SUMMED],
            F.max(F.when(is_price, F.col("value"))).alias("price")))
    so_far = Window.partitionBy("as_of", *ROLE).orderBy("state")
    # After its last change a role has nothing left.
    totals = changed.where(F.col("until").isNull()).select(
        "as_of", *ROLE, "state", *[F.sum(m).over(so_far).alias(m) for m in SUMMED], F.lead("state").over(so_far).alias("until"),
    ).where(F.col("until").isNotNull())
    prices = changed.where(F.col("until").isNotNull()).select("as_of", "price_asset", "state", "until", "price")
    each_state = F.explode(F.sequence("state", F.col("until") - 1))
    numbered = states.select("as_of.as_of", "as_of.state", F.col("as_of").alias("known"))
    roles = totals.unionByName(prices, allowMissingColumns=True).withColumn("state", each_state).drop("until")
    return roles.join(numbered, ["as_of", "state"]).drop("as_of", "state").withColumnRenamed("known", "as_of")
