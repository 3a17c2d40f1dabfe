"""Groups of subscribers that are alike and never smaller than a set size.

All subscribers start in one group.  A group is divided as long as an age limit
or one value of another attribute leaves enough people on both sides; the most
even division is taken.  Only counts of equal attributes are handled, not people.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiscope.sources.warehouse import Warehouse

TEXTS = ["gender", "nationality", "civilstatus", "socioeconomiclevel"]
#: Groups with more different attribute rows than this are divided by Spark, smaller ones within a task.
TASK_ROWS = 100_000


def _best_divisions(rows: DataFrame, least: int) -> DataFrame:
    """(part, cut): for every part that can be divided, the most even way."""
    sizes = rows.groupBy("part").agg(F.sum("clients").alias("size"))
    ages = rows.groupBy("part", "age").agg(F.sum("clients").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("part").orderBy(F.col("age").asc_nulls_first()))
    by_age = ages.select("part", F.lit("age").alias("field"), F.lit(None).cast("string").alias("value"), "age", upto.alias("n"))
    fields = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in TEXTS]))
    by_text = rows.select("part", "clients", fields).groupBy("part", "field", "value").agg(F.sum("clients").alias("n"))
    ways = by_age.unionByName(by_text.withColumn("age", F.lit(None).cast("int"))).join(sizes, "part")
    ways = ways.withColumn("even", F.least("n", F.col("size") - F.col("n"))).where(F.col("even") >= least)
    return ways.groupBy("part").agg(F.max(F.struct("even", "field", "value", "age")).alias("cut"))


def _divided(frame: pd.DataFrame, least: int) -> Iterator[pd.DataFrame]:
    """The groups of one part's rows.  Texts are codes, and the lowest age and code stand for null."""
    waiting = [frame]
    while waiting:
        rows = waiting.pop()
        size, best = rows["clients"].sum(), (least - 1, None)
        for field in ["age", *TEXTS]:
            counts = rows.groupby(field)["clients"].sum()
            n = counts.cumsum() if field == "age" else counts
            even = n.where(n <= size - n, size - n)
            if even.max() > best[0]:
                value = even.idxmax()
                best = (even.max(), rows[field] <= value if field == "age" else rows[field] == value)
        if best[1] is None:
            yield rows
        else:
            waiting += [rows[best[1]], rows[~best[1]]]


def anonymous_groups(wh: Warehouse, clients: DataFrame, least: int = 10, task_rows: int = TASK_ROWS) -> DataFrame:
    """Groups of at least ``least`` of ``clients`` with the attributes found in each.

    Null is a value of its own and the lowest age.  Fewer than ``least`` clients give no rows.
    """
    rows = clients.groupBy("age", *TEXTS).agg(F.count("*").alias("clients")).withColumn("part", F.lit("0"))
    rows, small, whole, step = wh.write(rows, "groups/0"), [], [], 0
    if (rows.agg(F.sum("clients")).first()[0] or 0) < least:
        rows = rows.limit(0)
    while True:
        large = rows.groupBy("part").count().where(F.col("count") > task_rows).select("part")
        small.append(rows.join(large, "part", "left_anti"))
        if large.isEmpty():
            break
        cuts = _best_divisions(rows.join(large, "part", "left_semi"), least)
        low = F.when(F.col("cut.field") == "age", F.col("age").isNull() | F.coalesce(F.col("age") <= F.col("cut.age"), F.lit(False)))
        for c in TEXTS:
            low = low.when(F.col("cut.field") == c, F.col(c).eqNullSafe(F.col("cut.value")))
        step += 1
        cut = rows.join(large, "part", "left_semi").join(cuts, "part", "left").withColumn("whole", F.col("cut").isNull())
        cut = wh.write(cut.withColumn("part", F.concat("part", F.when(low, "1").otherwise("0"))).drop("cut"), f"groups/{step}")
        whole.append(cut.where("whole").drop("whole"))
        rows = cut.where("not whole").drop("whole")

    def groups(frame: pd.DataFrame) -> pd.DataFrame:
        # Null sorts first: missing texts get the code -1, missing ages a number below all others.
        coded = frame.assign(age=frame["age"].astype("float64").fillna(float("-inf")), **{c: pd.factorize(frame[c])[0] for c in TEXTS})
        number = pd.Series(0, index=frame.index)
        for i, group in enumerate(_divided(coded, least)):
            number[group.index] = i
        return frame.assign(number=number)

    columns = ", ".join(["part string", "age int", *[f"{c} string" for c in TEXTS], "clients long", "number int"])
    numbered = reduce(DataFrame.unionByName, small).select("part", "age", *TEXTS, "clients").groupBy("part").applyInPandas(groups, columns)
    numbered = reduce(DataFrame.unionByName, [rows.withColumn("number", F.lit(0)) for rows in whole], numbered)
    # Sets leave null out, so values are wrapped; null then sorts first.
    values = lambda c: F.transform(F.array_sort(F.collect_set(F.struct(F.col(c).isNotNull().alias("known"), F.col(c).alias("value")))), lambda v: v["value"]).alias(c)
    age_min = F.when(F.count_if(F.col("age").isNull()) == 0, F.min("age"))
    return numbered.groupBy("part", "number").agg(F.sum("clients").alias("clients"), age_min.alias("age_min"), F.max("age").alias("age_max"), *map(values, TEXTS)).drop("part", "number")
