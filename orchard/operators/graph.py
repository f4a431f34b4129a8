"""Property graphs as two DataFrames, and iterative graph measures.

A graph is a vertex table (``node_id`` plus attributes) and an edge table
(``src``, ``dst`` plus attributes).  Iterative measures run one join-and-
aggregate plan per round from the Spark driver.  Each round's vertex state is
checkpointed to the session's reliable checkpoint folder (or, when asked,
only every few rounds), so plans stay small and a lost executor recomputes at
most those rounds; the convergence statistic is a small aggregation over the
stored state.

A vertex with very many outgoing edges would put them all into one task.  So its
edges are dealt over several parts by destination, and its value is sent to each part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_dir, stored


#: Outgoing edges of a vertex that stay together in one task.
EDGES_PER_PART = 500_000
#: Squared cosine from which two moves of all values count as one direction: what differs is then less than a tenth.
SAME_DIRECTION = 0.99


def split_hubs(edges: DataFrame, edges_per_part: int = EDGES_PER_PART) -> tuple[DataFrame, DataFrame]:
    """``edges`` with the ``part`` of their source that they fall into, and ``(id, parts)`` of the sources with several parts."""
    sizes = edges.groupBy(F.col("src").alias("id")).agg(F.ceil(F.count(F.lit(1)) / edges_per_part).cast("int").alias("parts"))
    hubs = sizes.where("parts > 1")
    dealt = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    return edges.join(hubs, edges["src"] == hubs["id"], "left").select(*[edges[c] for c in edges.columns], dealt.alias("part")), hubs


def _with_parts(vertices: DataFrame, hubs: DataFrame) -> DataFrame:
    return vertices.join(hubs, "id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))


def _to_parts(vertices: DataFrame, value: str) -> DataFrame:
    """``(src, value, part)``: a row for each part of a vertex's outgoing edges."""
    return vertices.select(F.col("id").alias("src"), value, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))


def _materialize(df: DataFrame, round_no: int, every: int, **stats: Column):
    """Store ``df`` for the next round and return it with the round's ``stats``.

    Rounds divisible by ``every`` are checkpointed reliably, the others
    persisted (and recomputed from the last checkpoint if blocks are lost).
    The statistics are one small aggregation over the stored rows.
    """
    if round_no % every == 0:
        stored = df.checkpoint(eager=True)
    else:
        stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    values = stored.agg(*[c.alias(n) for n, c in stats.items()]).first()
    return stored, values.asDict()


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst", out: str = "node_id") -> DataFrame:
    """Distinct ids that occur as an edge source or destination."""
    return edges.select(F.col(src).alias(out)).union(edges.select(F.col(dst).alias(out))).distinct()


def build_vertices(nodes: DataFrame, arcs: DataFrame, id_col: str = "node_id") -> DataFrame:
    """Vertex table: every node as stored, plus unlisted arc endpoints with NULL attributes.

    ``listed`` tells which vertices come from the node table.
    """
    attrs = [c for c in nodes.columns if c != id_col]
    listed = nodes.select(id_col, *attrs, F.lit(True).alias("listed"))
    missing = endpoints(arcs, out=id_col).join(nodes.select(id_col), id_col, "left_anti")
    fields = {f.name: f.dataType for f in nodes.schema.fields}
    unlisted = missing.select(
        id_col, *[F.lit(None).cast(fields[c]).alias(c) for c in attrs], F.lit(False).alias("listed")
    )
    return listed.unionByName(unlisted)


def triplets(vertices: DataFrame, edges: DataFrame, id_col: str = "node_id", attrs=("name", "role")) -> DataFrame:
    """Each edge with the attributes of both ends (``src_<attr>``, ``dst_<attr>``)."""
    src = vertices.select(
        F.col(id_col).alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs]
    )
    dst = vertices.select(
        F.col(id_col).alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs]
    )
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def in_degrees(edges: DataFrame, out: str = "vertex") -> DataFrame:
    """Incoming edges per vertex; vertices without incoming edges are omitted."""
    return edges.groupBy(F.col("dst").alias(out)).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame, out: str = "vertex") -> DataFrame:
    """Outgoing edges per vertex; vertices without outgoing edges are omitted."""
    return edges.groupBy(F.col("src").alias(out)).agg(F.count(F.lit(1)).alias("out_degree"))


def top_vertex(df: DataFrame, value: str, vertex: str = "vertex") -> DataFrame:
    """The row with the largest ``value``, ties the smaller vertex id."""
    return df.orderBy(F.col(value).desc(), F.col(vertex).asc()).limit(1)


def aggregate_neighbors(vertices: DataFrame, edges: DataFrame, reduce: Callable[[Column], Column], to_src: Column | None = None,
                        to_dst: Column | None = None, id_col: str = "node_id") -> DataFrame:
    """``(id_col, msg)``: what each vertex gets from its edges, reduced.

    ``to_src`` and ``to_dst`` are the messages that every edge sends to its ends, over ``src``, ``dst``, the edge's own columns and the
    attributes of both ends (``src_<attr>``, ``dst_<attr>``).  NULL messages are not sent, and vertices that get none are left out.
    Both ends are served in one pass, and messages are reduced before they are shuffled.
    """
    ends = [(F.col(end), message) for end, message in (("src", to_src), ("dst", to_dst)) if message is not None]
    if not ends:
        raise ValueError("a message to at least one end is needed")
    attrs = [c for c in vertices.columns if c != id_col]
    sent = F.explode(F.array(*[F.struct(end.alias("to"), message.alias("msg")) for end, message in ends])).alias("sent")
    messages = triplets(vertices, edges, id_col, attrs).select(sent).where("sent.msg IS NOT NULL")
    return messages.groupBy(F.col("sent.to").alias(id_col)).agg(reduce(F.col("sent.msg")).alias("msg"))


def degree_table(vertices: DataFrame, arcs: DataFrame, id_col: str = "node_id", role: str = "role") -> DataFrame:
    """Per vertex: in-degree, out-degree and distinct non-NULL roles among incoming neighbours."""
    ins = arcs.groupBy(F.col("dst").alias(id_col)).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = arcs.groupBy(F.col("src").alias(id_col)).agg(F.count(F.lit(1)).alias("out_degree"))
    src_roles = vertices.select(F.col(id_col).alias("src"), F.col(role).alias("_role"))
    roles = (
        arcs.select("src", "dst")
        .join(src_roles, "src", "left")
        .groupBy(F.col("dst").alias(id_col))
        .agg(F.count_distinct("_role").alias("in_roles"))
    )
    out = vertices.select(id_col).join(ins, id_col, "left").join(outs, id_col, "left").join(roles, id_col, "left")
    return out.select(
        id_col,
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_roles", F.lit(0)).alias("in_roles"),
    )


def propagate(
    state: DataFrame,
    edges: DataFrame,
    send,
    keep: str = "max",
    max_iter: int | None = 200,
    checkpoint_every: int = 1,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Push vertex values along edges until none changes; returns ``(id, value)``.

    ``state`` holds ``(id, value)``; a vertex with a NULL value has none yet and sends nothing.
    Each round, every vertex whose value changed in the previous round (all with a value in the first) sends
    ``send(value)`` along its out-edges; a vertex keeps the largest (``keep``
    = "max") or smallest ("min") of its value and the messages it receives.
    Values only move one way, so the loop reaches a fixpoint unless a cycle
    keeps improving them; if values still change after ``max_iter`` rounds,
    ``RuntimeError`` is raised.  Without ``max_iter`` there is no limit.  Parallel edges are merged first.
    """
    if keep not in ("max", "min"):
        raise ValueError("keep is 'max' or 'min'")
    reduce, better = (F.max, F.greatest) if keep == "max" else (F.min, F.least)
    checkpoint_dir(state.sparkSession)
    links, hubs = split_hubs(edges.select("src", "dst").distinct(), edges_per_part)
    links = links.repartition("src", "part").persist(StorageLevel.MEMORY_AND_DISK)
    current = _with_parts(state.select("id", "value", F.col("value").isNotNull().alias("active")), hubs).checkpoint()
    previous = None
    round_no = 0
    try:
        while True:
            round_no += 1
            msgs = links.join(_to_parts(current.where("active"), "value"), ["src", "part"]).groupBy(F.col("dst").alias("id")).agg(
                reduce(send(F.col("value"))).alias("msg")
            )
            value = better("value", "msg")
            nxt = current.join(msgs, "id", "left").select("id", value.alias("value"), (~value.eqNullSafe(F.col("value"))).alias("active"), "parts")
            nxt, stats = _materialize(nxt, round_no, checkpoint_every, changed=F.count_if(F.col("active")))
            if previous is not None:
                previous.unpersist()
            previous = current = nxt
            if not stats["changed"]:
                return current.select("id", "value")
            # The round after the last one only shows whether values have settled.
            if max_iter is not None and round_no > max_iter:
                raise RuntimeError(f"values still change after {max_iter} rounds; the graph has a cycle")
    finally:
        links.unpersist()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_iter: int = 100) -> DataFrame:
    """``(id, component)`` for every endpoint: the smallest id it is linked with, directly or through others.

    Edges count in both directions.  Each round hangs every vertex's larger neighbours on its
    smallest one, then its smaller neighbours too; the edges become stars around the smallest ids in
    about log n rounds, whatever the length of the chains.  A hub's edges are reduced
    before the shuffle and its rows can be split over tasks.  Self-loops give a component
    of their own; edges with a NULL end are left out.
    """
    edges = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    alone = edges.where("u = v").select("u", "v").distinct()
    stars = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    seen = None
    for _ in range(max_iter):
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(small.union(lower.select("u", "m")).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            roots = stars.select("v", F.col("v").alias("component")).union(alone).distinct()
            found = stars.select("u", "v").union(roots)
            return found.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
        seen = now
    raise RuntimeError(f"components still change after {max_iter} rounds")


def longest_path_depth(vertices: DataFrame, arcs: DataFrame, max_iter: int = 200, id_col: str = "node_id",
                       checkpoint_every: int = 1) -> DataFrame:
    """``(id, depth)``: arcs on the longest directed path ending at each vertex.

    Depths start at 0 and grow by propagation: a vertex keeps the largest
    ``depth + 1`` sent by the sources of its incoming arcs.  On a cycle depths
    never settle, and ``RuntimeError`` is raised after ``max_iter`` rounds.
    """
    state = vertices.select(F.col(id_col).alias("id"), F.lit(0).alias("value"))
    depths = propagate(state, arcs, lambda d: d + 1, "max", max_iter, checkpoint_every)
    return depths.select(F.col("id").alias(id_col), F.col("value").cast("int").alias("depth"))


def steps_from(vertices: DataFrame, arcs: DataFrame, start: int, id_col: str = "node_id") -> DataFrame:
    """``(id_col, distance, via)``: arcs on the shortest chain from ``start``, and the smallest neighbour one step nearer to it.

    Arcs count in both directions.  Both are NULL for vertices that no chain reaches, and ``via`` for ``start``.
    """
    ids = vertices.select(F.col(id_col).alias("id"))
    if ids.where(F.col("id") == start).isEmpty():
        raise ValueError(f"there is no vertex {start}")
    links = arcs.select("src", "dst").union(arcs.select("dst", "src")).where("src <> dst")
    found = propagate(ids.withColumn("value", F.when(F.col("id") == start, 0)), links, lambda d: d + 1, "min", max_iter=None)
    found = found.select(F.col("id").alias(id_col), F.col("value").alias("distance"))
    near, far = F.col("src_distance"), F.col("dst_distance")
    via = aggregate_neighbors(found, arcs.select("src", "dst"), F.min, F.when(far == near - 1, F.col("dst")), F.when(near == far - 1, F.col("src")), id_col)
    return found.join(via, id_col, "left").select(id_col, "distance", F.col("msg").alias("via"))


def triangles(edges: DataFrame, vertex: str = "vertex") -> DataFrame:
    """``(vertex, neighbours, triangles, clustering)`` of every endpoint; direction, repeats and self-loops don't count.

    Each edge points from its end with fewer neighbours to the other.  Then no vertex has more than about the square root of
    twice the number of edges ahead of it, hubs included, and each triangle is found once, from the end that points to both others.
    """
    pairs = stored(edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "neighbours")
    degree = stored(pairs.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.count("*").alias("n")), "degrees")
    ranked = (pairs.join(degree.select(F.col("v").alias("a"), F.struct("n", "v").alias("x")), "a").join(degree.select(F.col("v").alias("b"), F.struct("n", "v").alias("y")), "b"))
    ahead = stored(ranked.select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")).select(F.col("low.v").alias("u"), F.col("high.v").alias("v"), F.col("high.n").alias("n")), "ahead")
    other = ahead.select("u", F.col("v").alias("w"), F.col("n").alias("m"))
    open_pairs = ahead.join(other, "u").where(F.struct("n", "v") < F.struct("m", "w")).select("u", "v", "w")
    closed = open_pairs.join(ahead.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"])
    counts = closed.select(F.explode(F.array("u", "v", "w")).alias("v")).groupBy("v").agg(F.count("*").alias("triangles"))
    every = endpoints(edges, out="v").join(degree, "v", "left").join(counts, "v", "left")
    n, t = F.coalesce("n", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return every.select(F.col("v").alias(vertex), n.alias("neighbours"), t.alias("triangles"), F.when(n > 1, 2 * t / (n * (n - 1))).alias("clustering"))


def _moves_ahead(both: float, now: float, before: float, most: float) -> float:
    """How many times their last move all values still have to go, or 0 if the last two moves differ in direction.

    ``both``, ``now`` and ``before`` are the products of the last two moves with each other and with themselves.
    Moves shrink to at most the share ``most`` in a round.
    """
    if both <= 0 or both * both < SAME_DIRECTION * now * before:
        return 0.0
    share = min(both / before, most)
    return share / (1 - share)


def pagerank(
    edges: DataFrame,
    tol: float = 0.001,
    reset: float = 0.15,
    max_iter: int = 200,
    vertex: str = "vertex",
    checkpoint_every: int = 1,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """``(vertex, rank)``: PageRank iterated until no rank moves more than ``tol``.

    r(v) = reset + (1 - reset) * sum over edges u->v of r(u) / outdeg(u),
    starting from 1.0; parallel edges count, dangling vertices pass nothing
    on.  Ranks are finally scaled to sum to the number of vertices.

    After some rounds all ranks mostly move on by the same share of their last move.  Then the next round starts
    where such moves would end, so it takes far fewer rounds.  The result still is what an ordinary round leaves within ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    merged, hubs = split_hubs(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n")), edges_per_part)
    # Static per-round input: partitioned by source and part once, so rounds shuffle only ranks.
    weighted = (
        merged.join(outdeg, "src")
        .select("src", "dst", "part", (F.col("_n") / F.col("_out")).alias("_w"))
        .repartition("src", "part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    start = endpoints(edges, out="id").select("id", F.lit(1.0).alias("rank"), F.lit(0.0).alias("last"))
    ranks = _with_parts(start, hubs).checkpoint()
    previous = None
    try:
        for round_no in range(1, max_iter + 1):
            contrib = (
                weighted.join(_to_parts(ranks, "rank"), ["src", "part"])
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("_w")).alias("_in"))
            )
            new_rank = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("_in"), F.lit(0.0))
            nxt = ranks.join(contrib, "id", "left").select(
                "id", new_rank.alias("rank"), "parts", (new_rank - F.col("rank")).alias("move"), "last"
            )
            move, last = F.col("move"), F.col("last")
            nxt, stats = _materialize(nxt, round_no, checkpoint_every, moved=F.max(F.abs(move)), both=F.sum(move * last),
                                      now=F.sum(move * move), before=F.sum(last * last))
            if previous is not None:
                previous.unpersist()
            previous = nxt
            ranks = nxt.select("id", "rank", "parts", move.alias("last"))
            if stats["moved"] is None or stats["moved"] <= tol:
                break
            if ahead := _moves_ahead(stats["both"], stats["now"], stats["before"], 1.0 - reset):
                ranks = nxt.select("id", (F.col("rank") + ahead * move).alias("rank"), "parts", F.lit(0.0).alias("last"))
        else:
            raise RuntimeError(f"PageRank did not reach tolerance {tol} in {max_iter} rounds")
    finally:
        weighted.unpersist()
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    scale = float(totals["n"]) / float(totals["s"]) if totals["s"] else 1.0
    return ranks.select(F.col("id").alias(vertex), (F.col("rank") * F.lit(scale)).alias("rank"))
