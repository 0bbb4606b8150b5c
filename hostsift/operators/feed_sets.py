"""Questions about many possible catalogs, answered from one compile of all feeds.

Domains listed by exactly the same feeds share the fate of every catalog, so they are counted together:
a row (feeds, domains) says how many survivors those feeds list.  There are far fewer such sets than
domains, and removing or swapping feeds only regroups them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostsift.operators.joins import broadcast_if_small

SETS_AT_HAND = 500_000  # members of all sets that are looked at in one go

def feed_sets(listings: DataFrame, feed: str) -> DataFrame:
    """(feeds, domains): survivors by the sorted set of feeds that list them.

    ``listings`` has a row per ``domain`` and ``feed``; a set is no longer than the number of feeds.
    """
    per_domain = listings.groupBy("domain").agg(F.array_sort(F.collect_set(feed)).alias("feeds"))
    return per_domain.groupBy("feeds").agg(F.count("*").alias("domains"))


def _members(rows: DataFrame) -> DataFrame:
    numbered = rows.withColumn("set_id", F.monotonically_increasing_id())  # before the sets are taken apart
    return numbered.select("tier", "domains", F.size("feeds").alias("n"), "set_id", F.explode("feeds").alias("feed"))


def _kept(rows: DataFrame, feeds: DataFrame, how: str) -> DataFrame:
    """The sets (tier, feeds, domains) with only those members that a join with ``feeds`` keeps, summed anew."""
    left = _members(rows).join(broadcast_if_small(feeds), "feed", how).groupBy("set_id", "tier", "domains")
    return left.agg(F.array_sort(F.collect_list("feed")).alias("feeds")).groupBy("tier", "feeds").agg(F.sum("domains").alias("domains"))


def _placed(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The sets all of whose feeds are in ``places`` (feed, place), with the greatest of their places as ``last``."""
    known = _members(rows).join(broadcast_if_small(places), "feed").groupBy("set_id", "tier", "domains", "n")
    known = known.agg(F.array_sort(F.collect_list("feed")).alias("feeds"), F.max("place").alias("last"))
    return known.filter("size(feeds) = n").select("tier", "feeds", "domains", "last")


class _Removals:
    """Removes feeds one by one, given all sets (tier, feeds, domains) that become empty meanwhile."""

    def __init__(self, sets: list, adds: dict[int, int], general: dict[int, bool], size: dict[str, int]):
        self.sets, self.adds, self.general, self.size = sets, adds, general, size
        self.left = [len(s.feeds) for s in sets]
        self.of = defaultdict(list)
        for at, s in enumerate(sets):
            for feed in s.feeds:
                self.of[feed].append(at)
        self.gone = set()
        self.queue = [(n, -feed) for feed, n in adds.items()]
        heapq.heapify(self.queue)

    def least(self) -> tuple[int, int] | None:
        """(contribution, minus the id) of the feed that adds least."""
        while self.queue and (-self.queue[0][1] in self.gone or self.adds[-self.queue[0][1]] != self.queue[0][0]):
            heapq.heappop(self.queue)
        return self.queue[0] if self.queue else None

    def remove(self, feed: int) -> None:
        self.gone.add(feed)
        for at in self.of[feed]:
            s = self.sets[at]
            self.left[at] -= 1
            if self.left[at] == 0:
                self.size[s.tier] -= s.domains
            elif self.left[at] == 1:
                last = next(f for f in s.feeds if f not in self.gone)
                if self.general[last] == (s.tier == "general"):
                    self.adds[last] += s.domains
                    heapq.heappush(self.queue, (self.adds[last], -last))


def prune(sets: DataFrame, general: dict[int, bool], most: int) -> list[tuple[int, int, int, int]]:
    """Remove the feed that adds least until every feed left adds more than ``most`` domains.

    ``general`` tells for every feed id whether it is a general feed, which is measured by the domains it
    alone lists among general feeds, other feeds among all.  Ties remove the larger id.  Returns
    (feed, contribution, all_count, general_count) per removal.

    What a feed adds never falls, so feeds that add enough at first stay, and sets with one of them
    don't matter.  Of the others, the next removals are among those that add least now, for as long
    as one of these adds no more than the rest did.  So many are removed in one go, with the sets that
    have no other feeds at hand: as many as ``SETS_AT_HAND`` allows, and one at least.
    """
    spark = sets.sparkSession

    def table(rows, *columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns))

    whole = sets.select(F.lit("all").alias("tier"), "feeds", "domains")
    inner = _kept(whole.withColumn("tier", F.lit("general")), table([(i,) for i, g in general.items() if g], "feed"), "left_semi")
    rows = whole.unionByName(inner).checkpoint()
    found = {r.tier: r.n for r in rows.groupBy("tier").agg(F.sum("domains").alias("n")).collect()}
    size = {tier: found.get(tier, 0) for tier in ("all", "general")}
    adds, steps = dict.fromkeys(general, 0), []
    while adds:
        for r in rows.filter("size(feeds) = 1").select("tier", F.col("feeds")[0].alias("feed"), "domains").collect():
            if r.feed in adds and general[r.feed] == (r.tier == "general"):
                adds[r.feed] = r.domains
        order = sorted((i for i in adds if adds[i] <= most), key=lambda i: (adds[i], -i))
        if not order:
            break
        rows = _placed(rows, table(list(enumerate(order)), "place", "feed")).checkpoint()
        held, taken = 0, len(order)
        for r in rows.groupBy("last").agg(F.sum(F.size("feeds")).alias("n")).orderBy("last").collect():
            held += r.n
            if held > SETS_AT_HAND:
                taken = max(r["last"], 1)
                break
        others = order[taken:]
        bound = (adds[others[0]], -others[0]) if others else (most, float("inf"))
        removals = _Removals(rows.filter(F.col("last") < taken).collect(), {i: adds[i] for i in order[:taken]}, general, size)
        while (least := removals.least()) and least <= bound and least[0] <= most:
            removals.remove(-least[1])
            steps.append((-least[1], least[0], size["all"], size["general"]))
        if not others:
            break
        adds = {i: adds[i] for i in order if i not in removals.gone}
        rows = _kept(rows, table([(i,) for i in removals.gone], "feed"), "left_anti").checkpoint()
    return steps


def draft_impact(sets: DataFrame, entries: DataFrame, published: DataFrame) -> DataFrame:
    """Tier sizes under each draft catalog, and its general tier against the published one.

    ``sets`` are :func:`feed_sets` by name, ``entries`` (draft_id, name, is_general) with distinct names per
    draft, ``published`` the names of general feeds in force.  Drafts travel as bits, 64 to a word, so a
    set of feeds learns of all its drafts by or-ing words; equal outcomes are summed before the
    words are taken apart.  Columns: draft_id, all_count, general_count, kept (of the published general tier).
    """
    bit = F.expr("shiftleft(1L, cast(draft_id & 63 as int))")
    words = entries.groupBy("name", F.shiftright("draft_id", 6).alias("word")).agg(
        F.bit_or(bit).alias("lists"), F.bit_or(F.when(F.col("is_general"), bit).otherwise(F.lit(0))).alias("general")
    )
    numbered = sets.withColumn("set_id", F.monotonically_increasing_id()).checkpoint()
    members = numbered.select("set_id", "domains", F.explode("feeds").alias("name"))
    held = members.join(broadcast_if_small(published.select("name").distinct()), "name", "left_semi").select("set_id").distinct()
    reached = members.join(broadcast_if_small(words), "name").groupBy("set_id", "domains", "word").agg(
        F.bit_or("lists").alias("lists"), F.bit_or("general").alias("general")
    )
    outcomes = reached.join(held.withColumn("published", F.lit(True)), "set_id", "left").groupBy("word", "lists", "general", "published").agg(
        F.sum("domains").alias("domains")
    )
    bits = outcomes.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("b"))
    general = F.expr("general & shiftleft(1L, b) != 0")
    return bits.filter("lists & shiftleft(1L, b) != 0").groupBy((F.shiftleft("word", 6) + F.col("b")).alias("draft_id")).agg(
        F.sum("domains").alias("all_count"),
        F.sum(F.when(general, F.col("domains")).otherwise(0)).alias("general_count"),
        F.sum(F.when(general & F.col("published"), F.col("domains")).otherwise(0)).alias("kept"),
    )
