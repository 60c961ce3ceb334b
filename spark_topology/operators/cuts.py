"""Ways that hold the network together.

A way is critical when the shared nodes it touches fall apart without it.  In
the graph of ways and shared nodes, joined where a way has a link to a node,
these are the ways that are cut vertices.  Most ways touch two shared nodes:
such a way is a plain edge between them, critical where it is a bridge, which
leaves a much smaller graph.  Both are found with the method of
Tarjan and Vishkin ("An efficient parallel biconnectivity algorithm", 1985),
whose rounds grow with the logarithm of the network, not with its diameter:

1. Boruvka rounds pick a spanning forest.
2. Each tree is walked as an Euler tour whose places come from pointer
   doubling, so a subtree is one range of places.
3. Edges of the forest that lie on a common cycle are linked, and the
   components of these links are the blocks of the graph.  A vertex in more
   than one block is a cut vertex, and an edge that is a block is a bridge.

Every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .graph import _fix, smallest_reachable

#: A node of more ways than this is spread over several vertices around a hub.
CROWDED = 10_000

# Ranges of places are covered by blocks of 8, 64, 512, ... places.
_BITS = 3


def _incidence(links: DataFrame, crowded: int) -> DataFrame:
    """``(a, b)``: the edges of the graph between ways and nodes, as structs, and edges from the hub of a spread node to its parts.

    Ways with a single shared node cannot separate anything and are left out.
    The vertices of a spread node stay connected whatever way is taken away,
    so it separates exactly what the one node would.
    """
    pairs = links.select("way_id", "node_id").distinct()
    shared = pairs.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_ways")).filter("n_ways > 1")
    on_shared = pairs.join(shared, "node_id")
    several = on_shared.groupBy("way_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("way_id")
    parts = F.ceil(F.sqrt("n_ways"))
    part = F.when(F.col("n_ways") > crowded, F.pmod(F.xxhash64("way_id"), parts) + 1).otherwise(F.lit(0))
    vertex = lambda kind, name, part: F.struct(F.lit(kind).alias("kind"), F.col(name).alias("id"), part.cast("long").alias("part"))
    edges = on_shared.join(several, "way_id").select(vertex("way", "way_id", F.lit(0)).alias("a"), vertex("node", "node_id", part).alias("b"))
    spread = edges.filter("b.part > 0").select("b").distinct()
    hub = F.struct(F.lit("node").alias("kind"), F.col("b.id").alias("id"), F.lit(0).cast("long").alias("part"))
    return edges.unionByName(spread.select(hub.alias("a"), "b"))


def _shortened(incidence: DataFrame) -> DataFrame:
    """``(a, b, way_id)``: the same graph with each way of two nodes as an edge between them.

    ``way_id`` names the way that alone joins the two, and is null on other edges.
    """
    ends = incidence.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("b").alias("low"), F.max("b").alias("high"))
    short = (F.col("a.kind") == "way") & (F.col("n") == 2)
    joined = ends.filter(short).groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"), F.min("a.id").alias("way_id"))
    joined = joined.select(F.col("low").alias("a"), F.col("high").alias("b"), F.when(F.col("n") == 1, F.col("way_id")).alias("way_id"))
    rest = incidence.join(ends.filter(~short).select("a"), "a")
    return joined.unionByName(rest.select("a", "b", F.lit(None).cast("long").alias("way_id")))


def _jump(parents: DataFrame) -> DataFrame:
    """``(c, to)`` with ``to`` moved up to the root, which points to itself."""
    while True:
        up = parents.select(F.col("c").alias("to"), F.col("to").alias("top"))
        parents = _fix(parents.join(up, "to").select("c", F.col("top").alias("to"), (F.col("top") != F.col("to")).alias("moved")))
        if parents.filter("moved").isEmpty():
            return parents.select("c", "to")
        parents = parents.select("c", "to")


def _spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids ``e`` of a spanning forest of ``(e, a, b)``, and every vertex ``c`` that is not the root of its tree."""
    live, chosen, hooked = edges, edges.select("e").limit(0), edges.select(F.col("a").alias("c")).limit(0)
    while not live.isEmpty():
        ends = live.select("e", F.col("a").alias("c"), F.col("b").alias("to")).unionByName(
            live.select("e", F.col("b").alias("c"), F.col("a").alias("to"))
        )
        # Each component takes its smallest edge; two that take the same one would point at each other.
        picks = _fix(ends.groupBy("c").agg(F.min(F.struct("e", "to")).alias("p")).select("c", "p.e", "p.to"))
        roots = picks.groupBy("e").agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("c")).filter("n = 2").select("c")
        below = picks.join(roots, "c", "left_anti").select("c", "to")
        chosen, hooked = chosen.unionByName(picks.select("e")), hooked.unionByName(below.select("c"))
        tops = _jump(below.unionByName(roots.select("c", F.col("c").alias("to"))))
        top = lambda end: tops.select(F.col("c").alias(end), F.col("to").alias(f"top_{end}"))
        moved = live.join(top("a"), "a").join(top("b"), "b").filter("top_a != top_b")
        low, high = F.least("top_a", "top_b"), F.greatest("top_a", "top_b")
        live = _fix(moved.groupBy(low.alias("a"), high.alias("b")).agg(F.min("e").alias("e")))
    return chosen.distinct(), hooked


def _tour(forest: DataFrame, hooked: DataFrame) -> DataFrame:
    """``(arc, src, dst, tree, left)``: both directions of each edge, and how many arcs of the tour follow.

    An arc is followed by the next one out of the vertex it enters; the tour
    ends where it has used up the root's last arc.
    """
    arcs = forest.select((F.col("e") * 2).alias("arc"), F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        forest.select((F.col("e") * 2 + 1).alias("arc"), F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    around = Window.partitionBy("src").orderBy("arc")
    inner = hooked.select(F.col("c").alias("src"), F.lit(True).alias("inner"))
    first = F.when(F.col("inner"), F.min("arc").over(Window.partitionBy("src")))
    after = (
        arcs.join(inner, "src", "left")
        .select(F.col("arc").bitwiseXOR(F.lit(1)).alias("arc"), F.coalesce(F.lead("arc").over(around), first).alias("to"))
        .select("arc", F.coalesce("to", "arc").alias("to"), F.col("to").isNotNull().cast("long").alias("left"), F.col("to").isNull().alias("done"))
    )
    # Kept by arc, so that each round shuffles only the rows still on their way.
    walked = _fix(after.repartition("arc"))
    while not walked.filter("not done").isEmpty():
        ahead = walked.select(F.col("arc").alias("to"), F.col("to").alias("far"), F.col("left").alias("more"), F.col("done").alias("ends"))
        moved = walked.filter("not done").join(ahead, "to").select("arc", F.col("far").alias("to"), (F.col("left") + F.col("more")).alias("left"), F.col("ends").alias("done"))
        walked = _fix(walked.filter("done").unionByName(moved).repartition("arc"))
    return arcs.join(walked.select("arc", F.col("to").alias("tree"), "left"), "arc")


def _steps(start: Column, end: Column) -> Column:
    """The whole numbers from ``start`` up to, not including, ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _covering(low: Column, high: Column, levels: int) -> Column:
    """The fewest blocks ``(level, block)`` that cover the places from ``low`` to ``high``."""

    def full(level: int) -> tuple[Column, Column]:
        size = 1 << (_BITS * level)
        return F.shiftright(low + (size - 1), _BITS * level), F.shiftright(high + 1, _BITS * level)

    def blocks(level: int) -> Column:
        (start, end), (above, below) = full(level), full(level + 1)
        left, right = F.shiftleft(above, _BITS), F.shiftleft(below, _BITS)
        found = F.when(above < below, F.concat(_steps(start, left), _steps(right, end))).otherwise(_steps(start, end))
        return F.transform(found, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))

    return F.concat(*map(blocks, range(levels)))


def _reach(vertices: DataFrame, across: DataFrame) -> DataFrame:
    """``(v, lowest, highest)``: the places that edges outside the forest reach from the subtree of ``v``."""
    top = vertices.agg(F.max("place")).first()[0]
    levels = max(1, -(-(int(top) + 1).bit_length() // _BITS)) + 1
    blocks = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: F.struct(k.alias("level"), F.call_function("shiftright", F.col("place"), k * _BITS).alias("block")))
    reached = across.groupBy("tree", "place").agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
    by_block = (
        reached.select("tree", F.explode(blocks).alias("b"), "lowest", "highest")
        .groupBy("tree", "b.level", "b.block")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )
    asked = vertices.select("v", "tree", F.explode(_covering(F.col("start"), F.col("place"), levels)).alias("b")).select("v", "tree", "b.level", "b.block")
    return asked.join(by_block, ["tree", "level", "block"]).groupBy("v").agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def cuts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``v`` of each cut vertex and ``e`` of each bridge of an undirected graph ``(e, a, b)``: edges numbered from 0, none repeated, no loops."""
    chosen, hooked = _spanning_forest(edges)
    chosen = _fix(chosen)
    if chosen.isEmpty():
        return edges.select(F.col("a").alias("v")).limit(0), edges.select("e").limit(0)
    tour = _fix(_tour(edges.join(chosen, "e"), _fix(hooked)))

    # Counted from the end of the tour, a subtree holds the places from its way out, not included, to its way in.
    back = tour.select(F.col("arc").bitwiseXOR(F.lit(1)).alias("arc"), F.col("left").alias("out"))
    inner = tour.join(back, "arc").filter("left > out").select(F.col("dst").alias("v"), F.col("src").alias("parent"), "tree", F.col("left").alias("place"), (F.col("out") + 1).alias("start"), F.shiftright("arc", 1).alias("e"))
    roots = (
        tour.groupBy("tree")
        .agg(F.max(F.struct("left", "src")).alias("m"))
        .select(F.col("m.src").alias("v"), F.lit(None).cast("long").alias("parent"), "tree", (F.col("m.left") + 1).alias("place"), F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("e"))
    )
    vertices = _fix(inner.unionByName(roots))

    at = lambda end: vertices.select(F.col("v").alias(end), F.col("place").alias(f"place_{end}"), F.col("start").alias(f"start_{end}"))
    others = edges.join(chosen, "e", "left_anti").join(at("a"), "a").join(at("b"), "b")
    others = _fix(others.join(vertices.select(F.col("v").alias("a"), "tree"), "a"))
    across = others.select("tree", F.col("place_a").alias("place"), F.col("place_b").alias("other")).unionByName(
        others.select("tree", F.col("place_b").alias("place"), F.col("place_a").alias("other"))
    )
    # The forest edge above a vertex stands for it.  Two are on one cycle if an edge joins their separate subtrees ...
    within = lambda x, y: F.col(f"place_{x}").between(F.col(f"start_{y}"), F.col(f"place_{y}"))
    bridged = others.filter(~within("a", "b") & ~within("b", "a")).select("a", "b")
    # ... or if one leads from the lower subtree past the upper one.
    above = vertices.filter("parent is not null").select(F.col("v").alias("parent"), F.col("place").alias("top"), F.col("start").alias("bottom"))
    passed = (
        vertices.join(_reach(vertices.filter("parent is not null"), across), "v")
        .join(above, "parent")
        .filter("lowest < bottom or highest > top")
        .select(F.col("v").alias("a"), F.col("parent").alias("b"))
    )
    cycles = bridged.unionByName(passed).select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()
    blocks = smallest_reachable(cycles).select(F.col("src").alias("v"), F.col("dst").alias("block"))
    named = _fix(vertices.filter("parent is not null").join(blocks, "v", "left").select("v", "parent", "e", F.coalesce("block", "v").alias("block")))
    touching = named.select("v", "block").unionByName(named.select(F.col("parent").alias("v"), "block"))
    vertex = touching.groupBy("v").agg(F.min("block").alias("low"), F.max("block").alias("high")).filter("low < high").select("v")
    bridge = named.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("e").alias("e")).filter("n = 1").select("e")
    return vertex, bridge


def critical_ways(links: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``way_id`` of each way without which two connected shared nodes are connected no longer.

    A shared node has links of two or more ways.  Repeated links count once;
    an empty table has no critical way.
    """
    graph = _fix(_shortened(_fix(_incidence(links, crowded))))
    named = graph.select(F.col("a").alias("name")).unionByName(graph.select(F.col("b").alias("name"))).distinct()
    numbers = _fix(named.withColumn("v", F.monotonically_increasing_id()))
    number = lambda end: numbers.select(F.col("name").alias(end), F.col("v").alias(f"v_{end}"))
    numbered = graph.join(number("a"), "a").join(number("b"), "b")
    edges = _fix(numbered.select(F.monotonically_increasing_id().alias("e"), F.col("v_a").alias("a"), F.col("v_b").alias("b"), "way_id"))
    vertex, bridge = cuts(edges.select("e", "a", "b"))
    long_ways = numbers.filter("name.kind = 'way'").join(vertex, "v").select(F.col("name.id").alias("way_id"))
    return long_ways.unionByName(edges.filter("way_id is not null").join(bridge, "e").select("way_id"))
