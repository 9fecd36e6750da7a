"""Documents linked by the Jaccard similarity of their word 5-gram sets.

Two sets can reach the similarity only if they share one of their rarest
grams, so those route documents to the places where they can meet. Most
documents have so many grams of their own that they meet nobody. Elsewhere, a
document is a point: its grams are hashed into groups, and the group counts are
the coordinates. The overlap of two sets is at most the sum of the smaller
counts, coordinate by coordinate. An R-tree over the points, whose nodes hold
coordinate maxima, applies that bound to whole subtrees. Only pairs that pass
it are verified with the full sets.

Near copies come in groups of thousands, where all pairs would be too many. So
every document is first compared with one hub per shared gram, which is linear,
and the links found are merged into components. The second step searches the
R-trees for pairs that may still join two different components, and verifies
them on the spot. No link between components is lost, and pairs inside one are
not listed again.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.graph import components
from tunekiln.llm.sieve import build_sieve, may_hold, sieve_bits
from tunekiln.llm.tables import read, save, whole_row
from tunekiln.llm.tokens import slices
from tunekiln.llm.words import gram_codes, mix, word_codes

WORDS = 5
PERCENT = 80
GROUPS = 64
COMMON_GRAMS = 1 << 18
COUNTED_PERCENT = 30
CELL_ROWS = 2_000
CELL_GRAMS = 4_000_000
HUBS = 4
LEAF = 16
CODE_BITS = 48


def gram_set(codes: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 48-bit codes of a text's word runs; a shorter text is
    one run, an empty one has none."""
    if 0 < len(codes) < words:
        grams = mix(gram_codes(codes, len(codes)) + np.uint64(len(codes)))
    else:
        grams = gram_codes(codes, words)
    return np.unique(grams >> np.uint64(64 - CODE_BITS))


def _pack(codes: np.ndarray) -> bytes:
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BITS // 8].tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) * 8 // CODE_BITS, 8), np.uint8)
    out[:, :CODE_BITS // 8] = np.frombuffer(raw, np.uint8).reshape(-1, CODE_BITS // 8)
    return out.view("<i8").ravel()


def group_counts(grams: np.ndarray) -> bytes:
    """The point of a set: how many of its grams fall into each group."""
    return np.bincount((grams % np.uint64(GROUPS)).astype(np.int64),
                       minlength=GROUPS).astype(np.uint32).tobytes()


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, GROUPS)


def gram_sets(docs: DataFrame, id_col: str, text_col: str, carry: Sequence[str] | None) -> DataFrame:
    """Table of ``row`` (carried columns), ``id``, ``node`` (digest of
    the set, null if empty), ``n_grams``, ``point`` (group counts) and
    ``grams``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, bounds = word_codes(batch["text"], lower=True)
            sets = [gram_set(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            nodes = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0].view(np.int64))
                     if len(s) else None for s in sets]
            points = [group_counts(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(nodes, pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(points, pa.binary()),
                 pa.array([_pack(s) for s in sets], pa.binary())],
                ["row", "id", "node", "n_grams", "point", "grams"])

    carried = docs.select(*carry) if carry is not None else docs
    rows = docs.select(whole_row(carried).alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(build, T.StructType([
        rows.schema["row"], rows.schema["id"], T.StructField("node", T.LongType()),
        T.StructField("n_grams", T.LongType()), T.StructField("point", T.BinaryType()),
        T.StructField("grams", T.BinaryType())]))


def common_grams(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the most frequent grams, sorted, and their ranks from rare to
    frequent. Each task counts the grams that repeat within its batches, so
    grams that are rare everywhere are never shuffled. The table is bounded
    and only decides which grams are looked at first, not what is found."""
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = np.unique(_unpack(b"".join(batch["grams"].to_pylist())), return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(grams[often]), pa.array(counts[often])],
                                             ["gram", "n"])

    top = (sets.select("grams").mapInArrow(repeats, "gram long, n long").groupBy("gram")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).collect())
    codes = np.array([r["gram"] for r in reversed(top)], np.int64)
    order = np.argsort(codes)
    return codes[order], order


def first_rows(sets: DataFrame, nodes: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``node``, ``grams`` and ``draw`` of the sets, and a sieve that holds the
    draw of the first row of each node. By it, scans leave out equal sets, whose
    grams would all look repeated; the few that pass do no harm."""
    draw = F.xxhash64("nth").alias("draw")
    return sets.where("n_grams > 0").select("node", "grams", draw), build_sieve(nodes.select(draw))


def _by_node(batches: Iterator[pa.RecordBatch],
             firsts: Broadcast) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Per slice of ``first_rows``: the distinct nodes, all their grams in a
    row, and the bounds between nodes."""
    for batch in slices(batches, 1_000):
        first = may_hold(firsts.value, batch["draw"].to_numpy())
        sets = dict(compress(zip(batch["node"].to_pylist(), batch["grams"].to_pylist()), first))
        bounds = np.cumsum([0, *(len(x) * 8 // CODE_BITS for x in sets.values())])
        yield list(sets), _unpack(b"".join(sets.values())), bounds


def _needed(size: np.ndarray) -> np.ndarray:
    """Two similar sets share one of the first this many grams of each, in
    any order that is the same for all sets."""
    return size - -(-size * PERCENT // 100) + 1


def _counted(grams: np.ndarray) -> np.ndarray:
    return grams % 100 < COUNTED_PERCENT


def repeated_grams(rows: DataFrame, firsts: Broadcast, first: Broadcast | None = None) -> DataFrame:
    """Grams that occur in several sets of ``first_rows``.

    The first count takes ``COUNTED_PERCENT`` of all grams. Given its sieve,
    sets with enough counted grams of their own can meet nobody; the second
    count takes all grams of the other sets."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, bounds in _by_node(batches, firsts):
            if first is None:
                taken = grams[_counted(grams)]
            else:
                size = np.diff(bounds)
                alone = _counted(grams) & ~may_hold(first.value, grams)
                open_sets = np.add.reduceat(alone, bounds[:-1]) < _needed(size) if len(size) else size
                taken = grams[np.repeat(open_sets, size) & ~alone]
            yield pa.RecordBatch.from_arrays([pa.array(taken)], ["gram"])

    return (rows.mapInArrow(scan, "gram long")
            .groupBy("gram").count().where("count > 1").select("gram"))


def rare_grams(rows: DataFrame, firsts: Broadcast, common: tuple[np.ndarray, np.ndarray], first: Broadcast,
               second: Broadcast) -> DataFrame:
    """(``gram``, ``node``, ``reach``): grams by which a set can meet similar
    ones. ``reach`` is how many of its grams come from there on; two sets whose
    first common gram this is share no more than that.

    The order starts with grams that occur in one set only. They meet nobody,
    so they are not returned, and a set that has enough of them is done. The
    others follow from rare to common."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ranks = shared.value
        for nodes, grams, bounds in _by_node(batches, firsts):
            alone = _counted(grams) & ~may_hold(first.value, grams) | ~may_hold(second.value, grams)
            size = np.diff(bounds)
            own = np.diff(np.concatenate([[0], np.cumsum(alone)])[bounds])
            need = _needed(size) - own
            found, of, reach = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k in np.flatnonzero(need > 0):
                s = grams[bounds[k]:bounds[k + 1]][~alone[bounds[k]:bounds[k + 1]]]
                if len(codes):
                    at = np.minimum(np.searchsorted(codes, s), len(codes) - 1)
                    known = codes[at] == s
                    s = np.concatenate([s[~known], s[known][np.argsort(ranks[at[known]])]])
                found.append(s[:need[k]])
                of.append(np.full(len(found[-1]), nodes[k]))
                reach.append(size[k] - own[k] - np.arange(len(found[-1])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found, of, reach)],
                                             ["gram", "node", "reach"])

    return rows.mapInArrow(rarest, "gram long, node long, reach long")


def _may_link(bound: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether an overlap of ``bound`` would reach the similarity."""
    return (100 + PERCENT) * bound >= PERCENT * (size_a + size_b)


class PointTree:
    """R-tree over count vectors. Leaves hold ``LEAF`` points that are next to
    each other by size and largest coordinate; each node keeps the coordinate
    maxima and the smallest set size below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(1), np.log(sizes) // 0.1))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = [(self.points, self.sizes)]
        while len(self.levels[-1][0]) > LEAF:
            top, size = self.levels[-1]
            cuts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(size, cuts)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the points that may be similar to this one."""
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            tops, sizes = self.levels[level]
            bound = np.minimum(tops[at], point).sum(1, dtype=np.int64)
            at = at[_may_link(bound, size, sizes[at])]
            if level:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


def _with_points(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_grams").alias(f"n_{side}"),
                                        F.col("point").alias(f"point_{side}")), side)
    return pairs


def bounded_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose count vectors allow the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bound = np.minimum(_points(batch["point_a"]), _points(batch["point_b"])).sum(1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(_may_link(
                bound, batch["n_a"].to_numpy(), batch["n_b"].to_numpy())))

    return _with_points(pairs, nodes).mapInArrow(check, "a long, b long")


def full_sets(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(``node``, ``grams``) of the given nodes, from one row of each."""
    wanted = save(nodes.distinct().toDF("node"), "wanted-sets")
    sieve = build_sieve(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(sieve.value, batch["node"].to_numpy())))

    first = sets.where("node is not null").groupBy("node").agg(F.min("nth").alias("nth"))
    chosen = save(first.join(wanted, "node"), "wanted-rows").select("nth")
    return save(sets.where("node is not null").select("node", "nth", "grams")
                .mapInArrow(pick, "node long, nth long, grams binary")
                .join(chosen, "nth").select("node", "grams"), "full-sets")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def verified_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar, by their full sets."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(_unpack(x), _unpack(y)) for x, y in
                    zip(batch["grams_a"].to_pylist(), batch["grams_b"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = full_sets(pairs.select("a").union(pairs.select("b")), sets)
    for side in "ab":
        pairs = pairs.join(full.select(F.col("node").alias(side), F.col("grams").alias(f"grams_{side}")),
                           side)
    return pairs.mapInArrow(check, "a long, b long")


def _partners(cell: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a cell with the later rows that may be similar to it and
    belong to another component."""
    node, component, block, size, reach = (cell[c].to_numpy() for c in (
        "node", "component", "block", "n_grams", "reach"))
    points = _points(cell["point"])
    tree = PointTree(points, size)
    across = cell["i"][0].as_py() != cell["j"][0].as_py()
    for k in range(len(node)):
        open_to = ((node > node[k]) & (component != component[k])
                   & _may_link(np.minimum(reach, reach[k]), size, size[k]))
        if across:
            open_to &= block != block[k]
        if open_to.any():
            near = tree.search(points[k], size[k])
            yield k, near[open_to[near]]


def tree_links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join components which meet in a gram's group. ``rows``:
    gram, node, reach, component, n_grams, point.

    Large groups are cut into blocks, and every two blocks meet in a cell of
    their own, so no task holds a whole large group. A first search only marks
    the rows that have candidates. Full sets are fetched for these, and the
    second search verifies pairs where it finds them. A cell returns a link
    only if it joins two components that its earlier links had not joined, so
    there are fewer links than rows."""
    sizes = save(rows.groupBy("gram").agg(
        F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("n_grams") / CELL_GRAMS)).cast("int").alias("blocks"),
        (F.min("component") != F.max("component")).alias("open")).where("open").drop("open"), "open-grams")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = rows.join(sizes, "gram").withColumn("block", block).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "gram", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
        "block", "node", "component", "n_grams", "reach", "point")

    def mark(cell: pa.Table) -> pa.Table:
        meets = np.zeros(len(cell), bool)
        for k, near in _partners(cell):
            meets[near] = True
            meets[k] |= len(near) > 0
        return cell.filter(pa.array(meets))

    def link(cell: pa.Table) -> pa.Table:
        node = cell["node"].to_numpy()
        merged = np.unique(cell["component"].to_numpy(), return_inverse=True)[1]
        grams = [_unpack(g) for g in cell["grams"].to_pylist()]
        found = []
        for k, near in _partners(cell):
            for other in near:
                if merged[other] != merged[k] and _similar(grams[k], grams[other]):
                    merged[merged == merged[other]] = merged[k]
                    found.append((node[k], node[other]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    met = save(cells.groupBy("gram", "i", "j").applyInArrow(mark, cells.schema), "met")
    return (met.join(full_sets(met.select("node"), sets), "node").groupBy("gram", "i", "j")
            .applyInArrow(link, "a long, b long").distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str,
             carry: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The numbered rows (``row``, ``nth``), and what was found out about each
    by number: ``n_shingles``, ``component_id``, ``first``. The rows themselves
    are not shuffled."""
    sets = save(gram_sets(docs, id_col, text_col, carry).withColumn(
        "nth", F.monotonically_increasing_id()), "gram-sets")
    nodes = save(sets.where("node is not null").groupBy("node").agg(
        F.first("n_grams").alias("n_grams"), F.first("point").alias("point"), F.min("nth").alias("nth")), "nodes")

    scanned = first_rows(sets, nodes)
    # Each count finds few of all grams repeated: about one in 16 at most.
    bits = sieve_bits((nodes.agg(F.sum("n_grams")).first()[0] or 0) // 16)
    first = build_sieve(repeated_grams(*scanned), bits)
    grams = rare_grams(*scanned, common_grams(sets), first, build_sieve(repeated_grams(*scanned, first), bits))
    meetings = save(grams.distinct(), "meetings")
    draws = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(HUBS)]
    hubs = save(meetings.groupBy("gram").agg(
        F.array(*draws).alias("hubs"), (F.min("node") != F.max("node")).alias("met"))
        .where("met").drop("met"), "hubs")
    meetings = save(meetings.join(hubs, "gram"), "meetings")
    spokes = (meetings.select("node", F.explode("hubs").alias("hub")).where("node <> hub")
              .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = save(verified_links(save(bounded_pairs(spokes, nodes), "spokes"), sets), "hub-links")
    merged = save(components(links), "components")

    rows = (meetings.select("gram", "node", "reach").join(merged, "node", "left")
            .withColumn("component", F.coalesce("component", "node")).join(nodes.drop("nth"), "node"))
    links = links.union(save(tree_links(rows, sets), "tree-links"))
    merged = save(components(links), "components")

    labelled = sets.select("id", "nth", "n_grams", "node").join(merged, "node", "left").select(
        "id", "nth", "n_grams", F.coalesce("component", "node").alias("component"))
    least = F.struct(F.col("id").isNull(), "id", "nth")
    groups = save(labelled.where("component is not null").groupBy("component").agg(
        F.min(least).alias("least")), "groups")
    found = save(labelled.join(groups, "component", "left").select(
        "nth", F.col("n_grams").alias("n_shingles"),
        F.when(F.col("least").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        F.coalesce(F.col("least.nth") == F.col("nth"), F.lit(True)).alias("first")), "document-groups")
    return sets.select("row", "nth"), found


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   carry: Sequence[str] | None = None) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Words are split at ASCII white space, A-Z lower-cased. Two documents link
    when their sets of 5-word runs have a Jaccard similarity of 0.8 or more. A
    text of fewer words is one run; null and empty texts link with nothing.

    Returns the ``carry`` columns (all by default) with ``n_shingles``,
    ``component_id`` (the smallest id in the group; null ids come last) and
    ``first`` (true for exactly one row of each group, one with that id);
    input columns of these names are replaced.
    """
    results = ("n_shingles", "component_id", "first")
    names = [c for c in (carry if carry is not None else docs.columns) if c not in results]
    rows, found = _grouped(docs, id_col, text_col, names)
    return rows.join(found, "nth").select("row.*", *results)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each linked group, with the columns of ``docs``."""
    packed = docs.select(whole_row(docs).alias("doc"), F.col(id_col).alias("id"),
                         F.col(text_col).alias("text"))
    rows, found = _grouped(packed, "id", "text", ["doc"])
    dropped = save(found.where("not first").select("nth"), "near-copies")
    return rows.join(dropped, "nth", "left_anti").select("row.doc.*")


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_documents(read(spark, tables_dir, "documents"), carry=["doc_id"]).drop("first")
