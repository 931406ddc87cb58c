"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents are aggregated by the set of sources they belong to.  A small flow
network routes each set's tokens to the sources' quotas; repeating tokens costs
more with every pass, so quotas are met with fresh text first.  Whole documents
are then selected by seeded hash until each source has what was routed to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deuce.llm.staging import staged

ORDER_BITS = 63
BUCKET_BITS = 9
MAX_PATTERNS = 100_000


class FlowNetwork:
    """Minimum-cost flow, sent along all cheapest paths at once, for networks of pattern size."""

    def __init__(self) -> None:
        self.arcs: list[list] = []
        self.leaving: dict = {}

    def arc(self, start, end, room: int, cost: int) -> int:
        for a, b, r, c in ((start, end, room, cost), (end, start, 0, -cost)):
            self.leaving.setdefault(a, []).append(len(self.arcs))
            self.leaving.setdefault(b, [])
            self.arcs.append([b, r, c])
        return len(self.arcs) - 2

    def run(self, start, end) -> None:
        """Send as much as fits, always along cheapest paths.

        Each round searches once and then fills every path of the least cost, so
        there are as many rounds as different path costs, however many patterns.
        """
        level = dict.fromkeys(self.leaving, 0)
        while True:
            cost, queue, count = {start: 0}, [(0, 0, start)], 0
            while queue:
                far, _, node = heappop(queue)
                if far > cost[node]:
                    continue
                for k in self.leaving[node]:
                    other, room, price = self.arcs[k]
                    reached = far + price + level[node] - level[other]
                    if room > 0 and reached < cost.get(other, float("inf")):
                        cost[other], count = reached, count + 1
                        heappush(queue, (reached, count, other))
            if end not in cost:
                return
            highest = max(cost.values())
            for node in level:
                level[node] += cost.get(node, highest)
            while steps := self._steps(start, end, level):
                self._fill(start, end, level, steps)

    def _cheapest(self, k: int, node, level: dict) -> bool:
        other, room, price = self.arcs[k]
        return room > 0 and price + level[node] == level[other]

    def _steps(self, start, end, level: dict) -> dict:
        """How many arcs of cheapest paths lead to each node; empty if none reaches ``end``."""
        steps, queue = {start: 0}, [start]
        for node in queue:
            for k in self.leaving[node]:
                other = self.arcs[k][0]
                if other not in steps and self._cheapest(k, node, level):
                    steps[other] = steps[node] + 1
                    queue.append(other)
        return steps if end in steps else {}

    def _fill(self, start, end, level: dict, steps: dict) -> None:
        """Send what fits along the shortest of the cheapest paths, looking at each arc once."""
        untried = {node: list(self.leaving[node]) for node in steps}
        path, node = [], start
        while True:
            if node == end:
                sent = min(self.arcs[k][1] for k in path)
                for k in path:
                    self.arcs[k][1] -= sent
                    self.arcs[k ^ 1][1] += sent
                path, node = [], start
            elif not untried[node]:
                if node == start:
                    return
                node = self.arcs[path.pop() ^ 1][0]
                untried[node].pop()
            else:
                k = untried[node][-1]
                other = self.arcs[k][0]
                if steps.get(other) == steps[node] + 1 and self._cheapest(k, node, level):
                    path.append(k)
                    node = other
                else:
                    untried[node].pop()

    def flow(self, arc: int) -> int:
        return self.arcs[arc ^ 1][1]


def route_tokens(
    capacity: Mapping[tuple[int, ...], int], quota: Mapping[int, int], max_repeats: int
) -> dict[tuple[tuple[int, ...], int], int]:
    """Tokens that each membership pattern sends to each of its sources.

    The k-th pass over a pattern's tokens costs k * k, so passes spread evenly.
    """
    net, routes = FlowNetwork(), {}
    for pattern, tokens in capacity.items():
        for k in range(max_repeats):
            net.arc("in", ("pattern", pattern), tokens, k * k)
        for source in pattern:
            routes[pattern, source] = net.arc(("pattern", pattern), ("source", source), tokens * max_repeats, 0)
    for source, tokens in quota.items():
        net.arc(("source", source), "out", tokens, 0)
    if capacity and quota:
        net.run("in", "out")
    return {key: net.flow(arc) for key, arc in routes.items()}


def _seeded(seed: int, id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - ORDER_BITS)


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


def select_sizes(units: DataFrame, wanted: Mapping[int, int], tolerance: float) -> dict[int, list[tuple[int, int, int]]]:
    """Choose units of each source whose sizes add up to nearly ``wanted``, never more.

    ``units`` has (source, order, size).  Returns for each source a few ranges
    (after, upto, most): a unit is chosen if after < order <= upto and size <=
    most.  The first range takes units in seeded order until one doesn't fit;
    the next ones fill the rest with smaller units from further on, until what
    is missing is under ``tolerance`` of the wanted size or nothing fits.  Each
    step sums sizes per leading bits of the order, so the driver sees at most
    2 ** ``BUCKET_BITS`` sums per source, whatever the number of units.
    """
    spark, top = units.sparkSession, (1 << ORDER_BITS) - 1
    chosen: dict[int, list[tuple[int, int, int]]] = {s: [] for s in wanted}
    passes = {s: {"after": -1, "room": w, "most": w} for s, w in wanted.items() if w > 0}
    while passes:
        descent = {s: {"prefix": 0, "room": p["room"]} for s, p in passes.items()}
        ends: dict[int, tuple[int, int]] = {}
        for shift in range(ORDER_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            rows = [(s, d["prefix"], passes[s]["after"], passes[s]["most"]) for s, d in descent.items() if s not in ends]
            if not rows:
                break
            sums = (
                units.join(_table(spark, rows, "source int, prefix long, after long, most long"), "source")
                .where("order > after and size <= most and size > 0")
                .where(F.shiftright("order", shift + BUCKET_BITS) == F.col("prefix"))
                .groupBy("source", F.shiftright("order", shift).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("units"))
                .collect()
            )
            per_source: dict[int, list] = {row[0]: [] for row in rows}
            for row in sums:
                per_source[row["source"]].append((row["bucket"], row["size"], row["units"]))
            for source, buckets in per_source.items():
                state = descent[source]
                for bucket, size, count in sorted(buckets):
                    if size > state["room"]:
                        if count == 1 or not shift:
                            ends[source] = ((bucket << shift) - 1, ((bucket + 1) << shift) - 1)
                        state["prefix"] = bucket
                        break
                    state["room"] -= size
                else:
                    ends[source] = (top, top)
        for source, (upto, after) in ends.items():
            chosen[source].append((passes[source]["after"], upto, passes[source]["most"]))
            room = descent[source]["room"]
            if after == top or room <= tolerance * wanted[source]:
                del passes[source]
            else:
                passes[source] = {"after": after, "room": room, "most": room}
    return chosen


def mix_sources(
    docs: DataFrame,
    quotas: Mapping[str | None, float],
    sources: Column,
    size: Column,
    id_col: str = "doc_id",
    max_repeats: int = 2,
    seed: int = 11,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return ``docs`` with mix_source, mix_size and mix_copies: how often the mix takes each row.

    ``sources`` is an array of the names of the sources a document belongs to (a
    null name is a source like any other) and ``size`` its tokens; ``quotas`` has
    the tokens wanted of each source.  No document is taken more than
    ``max_repeats`` times, and what a source can't fill stays unfilled.  The
    choice depends on ids and ``seed`` alone, so reruns agree.

    Null sizes count as 0.  Documents of no listed source, or with a null source
    array, are taken 0 times and have no mix_source.  Rows that repeat an id are
    taken or left together.  Any columns of the three names are replaced.  The
    network has one node per set of sources; more than ``MAX_PATTERNS`` sets
    raise an error instead of filling the driver.
    """
    spark = docs.sparkSession
    names = list(quotas)
    known = [n for n in names if n is not None]
    missing = names.index(None) if None in names else -1
    number = F.array(*[F.lit(names.index(n)) for n in known]) if known else F.array(F.lit(-1))
    listed = F.array(*[F.lit(n) for n in known]) if known else F.array(F.lit(None).cast("string"))

    def index(name: Column) -> Column:
        place = F.array_position(listed, name).cast("int")
        return F.when(name.isNull(), F.lit(missing)).when(place > 0, F.element_at(number, F.greatest(place, F.lit(1)))).otherwise(-1)

    members = F.array_sort(F.array_distinct(F.filter(F.transform(sources, index), lambda k: k >= 0)))
    own = [c for c in docs.columns if c not in ("mix_source", "mix_size", "mix_copies")]
    row = docs.select(
        F.struct(*own).alias("row"),
        F.coalesce(F.array_join(members, ","), F.lit("")).alias("pattern"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        _seeded(seed, id_col).alias("order"),
        _seeded(seed + 1, id_col).alias("route"),
    )
    units = staged(row.drop("row"), "mix-units")

    sums = units.where("pattern <> ''").groupBy("pattern").agg(F.sum("size")).limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        raise ValueError(f"over {MAX_PATTERNS} different sets of sources")
    capacity = {tuple(map(int, p.split(","))): tokens for p, tokens in sums}
    flows = route_tokens(capacity, {k: round(quotas[n]) for k, n in enumerate(names)}, max_repeats)
    routes = []
    for pattern in capacity:
        total, upto = sum(flows[pattern, s] for s in pattern), 0
        for source in pattern if total else ():
            start, upto = upto, upto + flows[pattern, source]
            if upto > start:
                low, high = ((x << ORDER_BITS) // total for x in (start, upto))
                routes.append((",".join(map(str, pattern)), source, low, high - 1))
    routes = _table(spark, routes, "pattern string, source int, low long, high long")

    def routed(df: DataFrame) -> DataFrame:
        on = (df["pattern"] == routes["pattern"]) & df["route"].between(routes["low"], routes["high"])
        return df.join(routes, on, "left").drop(routes["pattern"]).drop("low", "high")

    there = {r[0]: r[1] for r in routed(units).where("source is not null").groupBy("source").agg(F.sum("size")).collect()}
    wanted = {s: min(round(quotas[names[s]]), max_repeats * tokens) for s, tokens in there.items()}
    passes = {s: wanted[s] // tokens if tokens else 0 for s, tokens in there.items()}
    chosen = select_sizes(
        routed(units).where("source is not null"), {s: wanted[s] - passes[s] * there[s] for s in there}, tolerance
    )
    picks = _table(
        spark,
        [(s, names[s], passes[s], chosen[s]) for s in there],
        "source int, mix_source string, passes int, ranges array<struct<after: long, upto: long, most: long>>",
    )
    inside = F.exists(
        "ranges",
        lambda r: (F.col("order") > r["after"]) & (F.col("order") <= r["upto"]) & (F.col("size") <= r["most"]),
    )
    return (
        routed(row)
        .join(picks, "source", "left")
        .select(
            "row",
            "mix_source",
            F.col("size").alias("mix_size"),
            F.coalesce(F.col("passes") + inside.cast("int"), F.lit(0)).alias("mix_copies"),
        )
        # Unpacked last, so that the documents' own columns can't stand in for those used above.
        .select("row.*", "mix_source", "mix_size", "mix_copies")
    )


def capped_shares(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Share ``total`` out by weight, but to nobody more than ``most`` times its size.

    What a cap leaves over is shared again by weight among the others.
    """
    shares, left = {}, dict(weights)
    while left:
        rest, weight = total - sum(shares.values()), sum(left.values())
        full = {k: most * sizes[k] for k, w in left.items() if rest * w / weight > most * sizes[k]}
        if not full:
            return shares | {k: rest * w / weight for k, w in left.items()}
        shares |= full
        left = {k: w for k, w in left.items() if k not in full}
    return shares
