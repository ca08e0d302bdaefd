"""Shortest and longest directed routes over distance-weighted pairs.

Routes follow edge direction, ignore self-loops and treat parallel edges as one pair. Paths are
compared by total ``distance_m`` (whole metres, so sums are exact), then by legs, then by the id
list element by element.

Shortest routes use a frontier Bellman-Ford: each round extends only the vertices whose best
route improved in the previous round and keeps the least cost per vertex. A cost is one number, the
distance followed by the legs, so a task sums up a hub's edges without holding or sorting them, and
ids are listed for the wanted route alone. Each round is written as a table, which cuts the lineage;
only whether the frontier is empty reaches the driver.

The longest simple route within a bounded number of legs is found exactly by meeting in the
middle: two-leg half-routes from the source and into the target, joined on the middle airport.
A half-route only conflicts with the other half through its inner airport, so the best two
halves per middle airport and side settle every conflict without enumerating all routes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmesh.operators.graph import looked_up
from airmesh.session import materialize

# Partial routes followed per leg by the dive that opens the search for long routes.
_DIVE_WIDTH = 1000
# A cost holds the number of legs in its last bits and the metres above them.
_LEG_BITS = 20
_PARTS = (f"shiftright(cost, {_LEG_BITS}) distance_m", f"cast(cost & {(1 << _LEG_BITS) - 1} as int) legs")
_ROUTE = "path array<bigint>, legs int, distance_m bigint"


def _costs(pairs: DataFrame, source: DataFrame, target: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``id, cost`` of every vertex that ``source(id)`` reaches, and the pairs as ``src, dst, cost``."""
    legs = materialize(pairs.select("src", "dst", (F.shiftleft("w", _LEG_BITS) + 1).alias("cost")), "routes")
    adj = legs.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    best = materialize(source.select("id", F.lit(0).cast("bigint").alias("cost")), "routes")
    frontier = best
    while True:
        if target is not None:
            frontier = _within_bound(frontier, best, target)
        near = looked_up(frontier.select(F.col("id").alias("src"), F.col("cost").alias("so_far")))
        found = adj.join(near, "src").groupBy(F.col("dst").alias("id")).agg(F.min(F.col("so_far") + F.col("cost")).alias("new"))
        better = F.coalesce(F.col("new") < F.col("cost"), F.col("cost").isNull())
        step = materialize(found.join(best, "id", "full").select("id", F.least("cost", "new").alias("cost"), better.alias("improved")), "routes")
        frontier = step.filter("improved").drop("improved")
        best = step.drop("improved")
        if frontier.isEmpty():
            adj.unpersist()
            return best, legs


def _within_bound(frontier: DataFrame, best: DataFrame, target: DataFrame) -> DataFrame:
    """Frontier rows no costlier than the best known route to the target; all rows while the
    target is unreached. The bound is a one-row aggregate, so joining it is a broadcast."""
    bound = best.join(target.select("id"), "id").agg(F.min("cost").alias("_bound"))
    return (frontier.crossJoin(F.broadcast(bound))
            .filter(F.col("_bound").isNull() | (F.col("cost") <= F.col("_bound")))
            .drop("_bound"))


def single_source(pairs: DataFrame, source: DataFrame) -> DataFrame:
    """``id, distance_m, legs`` of the best route from the one vertex in ``source(id)`` to every
    vertex it reaches (the source itself with 0 legs)."""
    return _costs(pairs, source)[0].selectExpr("id", *_PARTS)


def shortest_route(pairs: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """One row ``path, legs, distance_m`` for the best route from source to target; no rows when
    the target is unreachable or either id is missing.

    Pairs that lie on best routes are followed back from the target, leg by leg. All best routes have
    equally many legs, so the smallest id list takes the smallest next vertex from the source on.
    """
    best, legs = _costs(pairs, source, target)
    end = best.join(target.select("id"), "id").selectExpr("id", "cost", *_PARTS).first()
    spark = pairs.sparkSession
    if end is None:
        return spark.createDataFrame([], _ROUTE)
    known = best.filter(F.col("cost") <= end["cost"])
    at = [known.select(F.col("id").alias(side), F.col("cost").alias(f"{side}_cost")) for side in ("src", "dst")]
    used = materialize(legs.join(looked_up(at[0]), "src").join(looked_up(at[1]), "dst")
                       .filter(F.col("src_cost") + F.col("cost") == F.col("dst_cost")).select("src", "dst"), "routes")
    ahead, steps = spark.createDataFrame([(end["id"],)], "dst bigint"), []
    for _ in range(end["legs"]):
        steps.append(materialize(used.join(ahead, "dst", "left_semi"), "routes"))
        ahead = steps[-1].select(F.col("src").alias("dst")).distinct()
    path = [ahead.first()["dst"]]
    for step in reversed(steps):
        path.append(step.filter(F.col("src") == path[-1]).agg(F.min("dst")).first()[0])
    return spark.createDataFrame([(path, end["legs"], end["distance_m"])], _ROUTE)


def shortest_routes(pairs: DataFrame, source_id: DataFrame, target_id: DataFrame, k: int) -> DataFrame:
    """The ``k`` shortest different routes from source to target that repeat no vertex (all if there
    are fewer): ``position, path, legs, distance_m``.

    One search backwards from the target tells how far every vertex is from it. Partial routes then
    grow from the source by one leg at a time, and one goes on only if, by the shortest way from
    where it stands, it would still be among the best ``k`` known. A first dive that follows the most
    promising ones finds routes to compare with.

    A route is as much longer than the shortest one as the detours of its legs add up to, so the search
    after the dive needs only legs whose own detour keeps within the longest route found.
    """
    spark = pairs.sparkSession
    empty = spark.createDataFrame([], _ROUTE)
    source, target = source_id.first(), target_id.first()
    found = empty
    if source is not None and target is not None and source["id"] != target["id"]:
        source, target = source["id"], target["id"]
        back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
        toward = materialize(single_source(back, target_id), "routes")
        ahead = toward.select(F.col("id").alias("dst"), F.col("distance_m").alias("rest"))
        here = toward.select(F.col("id").alias("src"), F.col("distance_m").alias("direct"))
        legs = materialize(pairs.filter((F.col("src") != target) & (F.col("dst") != source)).join(looked_up(ahead), "dst").join(looked_up(here), "src")
                           .select("src", "dst", "w", "rest", (F.col("w") + F.col("rest") - F.col("direct")).alias("detour")), "routes")
        shortest = toward.filter(F.col("id") == source).first()
        start = spark.createDataFrame([([source], source, 0)], "path array<bigint>, last bigint, d bigint")
        best = [F.col("distance_m"), F.col("legs"), F.col("path")]
        limit = None
        for width in (_DIVE_WIDTH, None):
            partial, found = start, empty
            if limit is not None:
                legs = materialize(legs.filter(F.col("detour") <= limit - shortest["distance_m"]), "routes")
            while not partial.isEmpty():
                step = ((F.broadcast(partial) if width else partial).join(legs, F.col("last") == F.col("src")).filter(~F.array_contains("path", F.col("dst")))
                        .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("last"), (F.col("d") + F.col("w")).alias("d"), "rest"))
                if limit is not None:
                    step = step.filter(F.col("d") + F.col("rest") <= limit)
                step = materialize(step, "routes")
                complete = step.filter(F.col("last") == target).select("path", (F.size("path") - 1).alias("legs"), F.col("d").alias("distance_m"))
                found = materialize(found.unionByName(complete).orderBy(*best).limit(k), "routes")
                known = found.agg(F.count(F.lit(1)), F.max("distance_m")).first()
                limit = known[1] if known[0] == k else limit
                partial = step.filter(F.col("last") != target)
                if limit is not None:
                    partial = partial.filter(F.col("d") + F.col("rest") <= limit)
                if width:
                    partial = materialize(partial.orderBy(F.col("d") + F.col("rest"), "path").limit(width), "routes")
                partial = partial.drop("rest")
    place = F.row_number().over(Window.orderBy("distance_m", "legs", "path")).cast("int")
    return found.select(place.alias("position"), "path", "legs", "distance_m")


def _ranked_halves(halves: DataFrame, key: str, inner: str, k: int) -> DataFrame:
    """The ``k`` best halves per ``key`` by (distance desc, inner id asc), found by ``k`` rounds
    of a max aggregate so that a hub key is combined map-side rather than sorted in one task."""
    picked = None
    rest = halves
    for rank in range(1, k + 1):
        top = (rest.groupBy(key).agg(F.max(F.struct(F.col("d"), (-F.col(inner)).alias("neg"))).alias("b"))
               .select(key, F.col("b.d").alias("d"), (-F.col("b.neg")).alias(inner), F.lit(rank).alias("rank")))
        picked = top if picked is None else picked.unionByName(top)
        if rank < k:
            rest = rest.join(top.select(key, inner), [key, inner], "left_anti")
    return picked


def longest_route(pairs: DataFrame, source_id: DataFrame, target_id: DataFrame, max_legs: int) -> DataFrame:
    """One row ``path, legs, distance_m``: the longest route from source to target that repeats
    no vertex and has 1 to ``max_legs`` legs; ties to fewer legs, then the smaller id list.

    Up to four legs the search meets in the middle: a route is a forward half ``s -> x -> m`` and
    a backward half ``m -> y -> t`` (either may be a single leg). Halves are simple on their own,
    so the only conflict between two halves is ``x == y``; keeping the best two halves per middle
    airport on each side therefore always keeps the best compatible pair.
    """
    if max_legs < 1:
        raise ValueError("max_legs must be at least 1")
    if max_legs > 4:
        return _longest_by_bounds(pairs, source_id, target_id, max_legs)
    ends = (source_id.select(F.col("id").alias("s")).crossJoin(target_id.select(F.col("id").alias("t")))
            .filter(F.col("s") != F.col("t")))
    e = F.broadcast(ends)
    p = materialize(pairs.select("src", "dst", "w"), "routes")
    out_s = p.join(e, F.col("src") == F.col("s")).select(F.col("dst").alias("a"), F.col("w").alias("wa"), "s", "t")
    in_t = p.join(e, F.col("dst") == F.col("t")).select(F.col("src").alias("b"), F.col("w").alias("wb"), "s", "t")
    cands = [out_s.filter(F.col("a") == F.col("t"))
             .select(F.array("s", "t").alias("path"), F.lit(1).alias("legs"), F.col("wa").alias("distance_m"))]
    # one-leg halves: s -> m with m != t, and m -> t with m != s
    f1 = out_s.filter(F.col("a") != F.col("t")).select(F.col("a").alias("m"), F.col("wa").alias("d"), "s", "t")
    b1 = in_t.filter(F.col("b") != F.col("s")).select(F.col("b").alias("m"), F.col("wb").alias("d"))
    if max_legs >= 2:
        two = f1.join(b1.withColumnRenamed("d", "d2"), "m")
        cands.append(two.select(F.array("s", "m", "t").alias("path"), F.lit(2).alias("legs"),
                                (F.col("d") + F.col("d2")).alias("distance_m")))
    if max_legs >= 3:
        nxt = p.select(F.col("src").alias("m0"), F.col("dst").alias("m1"), F.col("w").alias("w1"))
        f2 = (f1.join(nxt, F.col("m") == F.col("m0"))
              .filter((F.col("m1") != F.col("s")) & (F.col("m1") != F.col("t")))
              .select(F.col("m1").alias("m"), F.col("m").alias("x"), (F.col("d") + F.col("w1")).alias("d")))
        top_f = _ranked_halves(f2, "m", "x", 2 if max_legs >= 4 else 1)
        three = (top_f.filter(F.col("rank") == 1).join(b1.withColumnRenamed("d", "d2"), "m").crossJoin(e))
        cands.append(three.select(F.array("s", "x", "m", "t").alias("path"), F.lit(3).alias("legs"),
                                  (F.col("d") + F.col("d2")).alias("distance_m")))
        if max_legs >= 4:
            prv = p.select(F.col("src").alias("m1"), F.col("dst").alias("m0"), F.col("w").alias("w1"))
            b1e = in_t.filter(F.col("b") != F.col("s")).select(F.col("b").alias("y"), F.col("wb").alias("d"), "s", "t")
            b2 = (b1e.join(prv, F.col("y") == F.col("m0"))
                  .filter((F.col("m1") != F.col("s")) & (F.col("m1") != F.col("t")))
                  .select(F.col("m1").alias("m"), "y", (F.col("d") + F.col("w1")).alias("d")))
            top_b = _ranked_halves(b2, "m", "y", 2)
            four = (top_f.select("m", "x", F.col("d").alias("df"))
                    .join(top_b.select("m", "y", F.col("d").alias("db")), "m")
                    .filter(F.col("x") != F.col("y")).crossJoin(e))
            cands.append(four.select(F.array("s", "x", "m", "y", "t").alias("path"), F.lit(4).alias("legs"),
                                     (F.col("df") + F.col("db")).alias("distance_m")))
    allc = cands[0]
    for c in cands[1:]:
        allc = allc.unionByName(c)
    return (allc.orderBy(F.col("distance_m").desc(), F.col("legs"), F.col("path")).limit(1)
            .select("path", F.col("legs").cast("int").alias("legs"), F.col("distance_m").cast("bigint").alias("distance_m")))


def _best_tails(pairs: DataFrame, target: int, legs: int) -> list[DataFrame]:
    """For every number of legs left up to ``legs``: how far a walk to the target can still get from
    each vertex, as ``id, far, via, second``. ``far`` is the longest walk that never turns straight
    back, ``via`` its next vertex, ``second`` the longest by another next vertex."""
    edges = pairs.select(F.col("src").alias("id"), F.col("dst").alias("via"), "w")
    last_leg = edges.filter(F.col("via") == target).select("id", "via", F.col("w").alias("d"))
    tails = []
    for _ in range(legs):
        steps = last_leg
        if tails:
            onward = tails[-1].select(F.col("id").alias("via"), "far", F.col("via").alias("turn"), "second")
            rest = F.when(F.col("turn") != F.col("id"), F.col("far")).otherwise(F.col("second"))
            steps = steps.unionByName(edges.join(onward, "via").withColumn("d", F.col("w") + rest)
                                      .filter(F.col("d").isNotNull()).select("id", "via", "d"))
        ranked = _ranked_halves(materialize(steps, "tails"), "id", "via", 2)
        first = F.col("rank") == 1
        tails.append(materialize(ranked.groupBy("id").agg(
            F.max(F.when(first, F.col("d"))).alias("far"), F.max(F.when(first, F.col("via"))).alias("via"),
            F.max(F.when(~first, F.col("d"))).alias("second")), "tails"))
    return tails


def _longest_by_bounds(pairs: DataFrame, source_id: DataFrame, target_id: DataFrame, max_legs: int) -> DataFrame:
    """Branch and bound for more than four legs: partial routes grow by one leg at a time, and one
    goes on only if it can still become as long as the longest complete route known.

    How far it can get comes from :func:`_best_tails`. A first dive that follows the most promising
    partial routes finds a long route to compare with; the search after it is complete, so the dive
    only decides how much is searched.
    """
    empty = pairs.sparkSession.createDataFrame([], _ROUTE)
    source, target = source_id.first(), target_id.first()
    if source is None or target is None or source["id"] == target["id"]:
        return empty
    source, target = source["id"], target["id"]
    p = materialize(pairs.filter((F.col("dst") != source) & (F.col("src") != target)).select("src", "dst", "w"), "routes")
    tails = _best_tails(p, target, max_legs - 1)
    start = empty.sparkSession.createDataFrame([([source], source, 0)], "path array<bigint>, last bigint, d bigint")

    def grow(partial: DataFrame, left: int) -> tuple[DataFrame, DataFrame | None]:
        """Complete routes one leg on, and partial ones with the length they can reach at most."""
        step = (partial.join(p, F.col("last") == F.col("src")).filter(~F.array_contains("path", F.col("dst")))
                .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("last"), (F.col("d") + F.col("w")).alias("d")))
        complete = step.filter(F.col("last") == target).select(
            "path", (F.size("path") - 1).alias("legs"), F.col("d").alias("distance_m"))
        if not left:
            return complete, None
        rest = F.when(~F.array_contains("path", F.col("via")), F.col("far")).otherwise(F.col("second"))
        ahead = step.filter(F.col("last") != target).join(tails[left - 1], F.col("last") == F.col("id"))
        return complete, ahead.withColumn("reach", F.col("d") + rest).filter(F.col("reach").isNotNull()).select("path", "last", "d", "reach")

    def search(width: int | None, known: int) -> tuple[int, DataFrame]:
        partial, found = start, empty
        for left in reversed(range(max_legs)):
            complete, ahead = grow(partial, left)
            complete = materialize(complete.filter(F.col("distance_m") >= known).orderBy(F.col("distance_m").desc(), "legs", "path").limit(1), "routes")
            known = max(known, complete.agg(F.max("distance_m")).first()[0] or 0)
            found = found.unionByName(complete)
            if ahead is not None:
                ahead = ahead.filter(F.col("reach") >= known)
                partial = materialize(ahead.orderBy(F.col("reach").desc(), "path").limit(width) if width else ahead, "routes").drop("reach")
        return known, found

    known, _ = search(_DIVE_WIDTH, 0)
    _, found = search(None, known)
    return found.orderBy(F.col("distance_m").desc(), "legs", "path").limit(1)
