"""How often and how much an account paid shortly before each payment.

A range window over all payments of an account would hold a busy account in one task and add
up its frames again for every row.  Here time is cut into blocks, and a window is the
difference of two running sums:

1. payments of the same account and second become one row, as they never count for each other;
2. each such second asks for the sums before itself and before the start of every window;
3. a running sum over each (account, block) answers within the block, and the running sums of
   whole blocks, a few for each account, add what came before.

So the work grows in proportion to the payments, and the largest task holds one block of one account.
Amounts are added as decimals, which makes differences of sums exact to nine places.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 86_400


def payment_velocity(payments: DataFrame, key: str, account: str, time: str, amount: str, windows: Mapping[str, int],
                     block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per ``key``: ``payments_<w>``, ``amount_<w>`` for each window and ``seconds_since_last``.

    ``windows`` maps a suffix to a length in whole seconds.  A window ends just before the
    payment's own second.  Rows with one key count as one payment, and NaN amounts add nothing.
    """
    rows = payments.select(key, F.col(account).alias("account"), F.col(time).alias("t"), F.col(amount).alias("x")).dropDuplicates([key])
    x = F.when(F.isnan("x"), 0.0).otherwise(F.col("x")).cast("decimal(28,9)")
    seconds = rows.groupBy("account", "t").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"))
    zero = F.lit(0).cast("decimal(38,9)")
    starts = {"": 0, **windows}
    asked = F.array(*[F.struct(
        F.lit(suffix).alias("suffix"), (F.col("t") - back).alias("at"), (F.col("n") if not back else F.lit(0).cast("long")).alias("n"),
        (F.col("x").cast("decimal(38,9)") if not back else zero).alias("x")) for suffix, back in starts.items()])
    points = seconds.select("account", "t", F.inline(asked)).withColumn("block", F.floor(F.col("at") / block_seconds))
    last = F.max(F.when(F.col("n") > 0, F.col("at")))

    before = Window.partitionBy("account", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = points.select("account", "t", "suffix", "block", F.sum("n").over(before).alias("n"), F.sum("x").over(before).alias("x"),
                           last.over(before).alias("last"))
    earlier = Window.partitionBy("account").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = points.groupBy("account", "block").agg(F.sum("n").alias("n"), F.sum("x").alias("x"), last.alias("last")).select(
        "account", "block", *(f(c).over(earlier).alias(f"{c}_earlier") for f, c in ((F.sum, "n"), (F.sum, "x"), (F.max, "last"))))

    def upto(c: str):
        return F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_earlier", F.lit(0))

    sums = within.join(blocks, ["account", "block"]).groupBy("account", "t").agg(
        F.max(F.when(F.col("suffix") == "", F.coalesce("last", "last_earlier"))).alias("last"),
        *(F.sum(F.when(F.col("suffix") == s, upto(c))).alias(f"{c}{s}") for s in starts for c in ("n", "x")))
    return rows.select(key, "account", "t").join(sums, ["account", "t"]).select(
        key, *(e for s in windows for e in ((F.col("n") - F.col(f"n{s}")).alias(f"payments_{s}"),
                                            (F.col("x") - F.col(f"x{s}")).cast("double").alias(f"amount_{s}"))),
        (F.col("t") - F.col("last")).alias("seconds_since_last"))
