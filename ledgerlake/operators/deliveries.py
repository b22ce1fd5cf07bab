"""What a feed of deliveries stored, load by load, worked out from each id's own history.

``deliveries`` holds the transactions sheets of many loads, each row with its
``load_id`` and ``loaded_at``.  None of these functions runs load by load: the
work is a few groupings by transaction id, whatever the number of loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, exact_sum
from ledgerlake.operators.staging import zero_filled_money

KEY = "transaction_id"


def ordered_loads(deliveries: DataFrame) -> DataFrame:
    """load_id, load_date, received rows and turn (from 1) of each load: by arrival, then id.

    There is one row per load, so ranking them in one task is no burden.
    """
    loads = deliveries.groupBy("load_id").agg(F.min("loaded_at").alias("arrived"), F.count("*").alias("received"))
    turn = F.row_number().over(Window.orderBy("arrived", "load_id"))
    return loads.select("load_id", F.col("arrived").cast("date").alias("load_date"), "received", turn.alias("turn"))


def replay(deliveries: DataFrame, loads: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that incremental loads in turn add to ``stored``, and what each load found changed.

    An id is stored by the first load that has it, in its least version there;
    a row without an id is stored by the first load that has it, unless it is
    stored already.  Returns the added rows with their ``turn``, and turn and
    ``changed``: the ids stored earlier for which the load has another version.
    """
    columns = stored.columns
    others = [c for c in columns if c != KEY]
    arrived = deliveries.join(loads.select("load_id", "turn"), "load_id").select("turn", *columns)
    rows = arrived.unionByName(stored.select(F.lit(0).alias("turn"), *columns))
    keyed = rows.where(F.col(KEY).isNotNull())
    first = keyed.groupBy(KEY).agg(F.min(F.struct("turn", *others)).alias("first"))
    bare = rows.where(F.col(KEY).isNull()).groupBy(*columns).agg(F.min("turn").alias("turn"))
    added = first.select("first.turn", KEY, *[f"first.{c}" for c in others]).unionByName(bare.select("turn", *columns))
    later = arrived.where(F.col(KEY).isNotNull()).select(F.col("turn").alias("now"), KEY, F.struct(*others).alias("row"))
    stored_row = F.struct(*[F.col(f"first.{c}").alias(c) for c in others])
    differs = later.join(first, KEY).where((F.col("now") > F.col("first.turn")) & ~F.col("row").eqNullSafe(stored_row))
    changed = differs.select(F.col("now").alias("turn"), KEY).distinct().groupBy("turn").agg(F.count("*").alias("changed"))
    return added.where("turn > 0"), changed


def load_log(loads: DataFrame, added: DataFrame, changed: DataFrame, stored_before: int) -> DataFrame:
    """What each load received, added and found changed, and the rows stored after it."""
    per_load = added.groupBy("turn").agg(F.count("*").alias("added"))
    log = loads.join(per_load, "turn", "left").join(changed, "turn", "left").fillna(0, ["added", "changed"])
    so_far = F.sum("added").over(Window.orderBy("turn")) + F.lit(stored_before)
    return log.select("load_id", "load_date", "received", "added", "changed", so_far.alias("stored_rows"))


def revenue_as_reported(deliveries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each sales month's revenue as it was known at every month end from ``first`` to ``last``.

    Of each transaction id, only the newest version known at the time counts.
    A version adds to its sales month from its load on and is taken out again
    by the next one, so the figures of all month ends are running sums over
    these changes, and no delivery is read once per month end.
    """

    def months(day: str) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    others = [c for c in deliveries.columns if c not in (KEY, "load_id", "loaded_at")]
    # The newest version of each id at the end of each month that brought one.
    known = deliveries.where(F.col(KEY).isNotNull()).groupBy(
        KEY, F.greatest(months("loaded_at"), F.lit(start)).alias("known")
    ).agg(F.max(F.struct("loaded_at", "load_id", *others)).alias("row")).where(F.col("known") <= end)
    version = known.select(
        KEY, "known", months("row.transaction_date").alias("sold"), zero_filled_money("row.revenue_ngn").alias("revenue")
    )
    following = F.lead("known").over(Window.partitionBy(KEY).orderBy("known"))
    spans = version.withColumn("until", following)
    change = F.explode(F.array(
        F.struct(F.col("known").alias("at"), F.lit(1).alias("n"), F.col("revenue").cast(TOTAL).alias("amount")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"), (-F.col("revenue")).cast(TOTAL).alias("amount")),
    ))
    changes = spans.select("sold", change.alias("c")).where("c.at IS NOT NULL").groupBy("sold", "c.at").agg(
        F.sum("c.n").alias("n"), exact_sum("c.amount").alias("amount")
    )
    # From here on there is at most one row per sales month and month end.
    so_far = Window.partitionBy("sold").orderBy("at")
    totals = changes.select(
        "sold",
        "at",
        F.sum("n").over(so_far).alias("transactions"),
        F.sum("amount").over(so_far).cast(TOTAL).alias("revenue"),
        F.coalesce(F.lead("at").over(so_far) - 1, F.lit(end)).alias("to"),
    )
    filled = totals.withColumn("at", F.explode(F.sequence("at", "to")))
    return filled.where("transactions > 0").select(
        F.last_day(F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))).alias("known_on"),
        F.floor(F.col("sold") / 12).cast("int").alias("year"),
        (F.col("sold") % 12 + 1).cast("int").alias("month"),
        "transactions",
        "revenue",
    )
