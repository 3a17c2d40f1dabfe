"""Choosing cell sites that together reach the most subscribers.

Greedy choice with lazy bounds: what a site adds can only shrink as others are
chosen, so an earlier count stays an upper bound.  Each step first counts anew
the sites with the highest bounds.  Where that does not settle the choice, one
pass over the visits of subscribers not reached yet counts all sites anew, so a
step takes a few jobs however many sites there are.  Only names and counts of
the best sites reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.sources.warehouse import Warehouse

#: Sites counted anew at first in a step, and sites whose bounds the driver holds.
LOOK = 16
CANDIDATES = 4096
PLAN_SCHEMA = "step int, antennaid string, new_clients bigint, reached bigint, reach_share double"


def reach_plan(wh: Warehouse, events: DataFrame, sites: int = 20, look: int = LOOK, candidates: int = CANDIDATES) -> DataFrame:
    """Up to ``sites`` antennas, each the one that adds most subscribers to those before it.

    Ties go to the smaller antennaid by code point.  Events without an id do not count.
    """
    spark = wh.spark
    seen = events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull()).select("antennaid", "clientid").distinct()
    # In order of site, so that counting a few sites reads few row groups; a busy site still spans many tasks.
    visits = wh.write(seen.repartitionByRange("antennaid", "clientid").sortWithinPartitions("antennaid"), "site_visits")
    everyone = visits.select("clientid").distinct().count()
    left, place, recent, total, plan = visits, 0, [], 0, []

    def not_reached() -> DataFrame:
        """The visits in ``left`` of subscribers whom no site chosen since reaches."""
        reached = left.where(F.col("antennaid").isin(recent)).select("clientid")
        return left.join(reached, "clientid", "left_anti") if recent else left

    def highest(step: int) -> tuple[list, int]:
        """Entries of negative bound, antenna and ``step``, and the highest bound that sites without an entry can have."""
        counts = left.groupBy("antennaid").agg(F.count("*").alias("bound"))
        known = counts.orderBy(F.col("bound").desc(), "antennaid").limit(candidates).collect()
        return [(-r.bound, r.antennaid, step) for r in known], known[-1].bound if len(known) == candidates else 0

    heap, beyond = highest(1)
    for step in range(1, sites + 1):
        stale = [heapq.heappop(heap)[1] for _ in range(min(look, len(heap)))] if step > 1 else []
        if stale:
            gains = not_reached().where(F.col("antennaid").isin(stale)).groupBy("antennaid").count().collect()
            for r in gains:
                heapq.heappush(heap, (-r["count"], r.antennaid, step))
        if step > 1 and (not heap or heap[0][2] < step or -heap[0][0] <= beyond):
            # Two places take turns, as one is read while the other is written.
            left, place, recent = wh.write(not_reached(), f"visits_left_{place}"), 1 - place, []
            heap, beyond = highest(step)
        if not heap:
            break
        gain, name, _ = heapq.heappop(heap)
        total -= gain
        recent.append(name)
        plan.append((step, name, -gain, total, total / everyone))
    return spark.createDataFrame(plan, PLAN_SCHEMA)
