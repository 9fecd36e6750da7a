"""Merkle tree over the rows of a dataset, with a proof for every row.

A manifest shows later, row by row, that a copy of the dataset is the one that
was recorded: whoever holds the root needs only a row and its path to check it.

Every group (a source, say) has a tree of its own over its rows in id order,
and the groups' subroots are the leaves of the tree above. A level is built by
one aggregation. It spreads the children of a parent into ``fanout`` slot
columns, whose concatenation is hashed to give the parent. The same columns
without a child's own slot are that child's siblings. Levels shrink by the
fanout, so a tree over billions of rows has about ten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekiln.llm.tables import save, whole_row
from tunekiln.operators.ranking import ranked_with_total

FANOUT = 16
RECORDED = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of the values in a row, each written as its byte
    count, a colon and the value, or ``-`` for null. No two different rows
    are written alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _slots(fanout: int) -> list[Column]:
    return [F.col(f"slot{k}") for k in range(fanout)]


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of every tree that still has several nodes.

    ``nodes`` and the result: ``tree``, ``at`` (place in its level), ``n``
    (nodes of that level), ``hash``; parents also have their ``slot*``."""
    slots = [F.max(F.when(F.col("at") % fanout == k, F.col("hash"))).alias(f"slot{k}")
             for k in range(fanout)]
    return (nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / fanout).alias("at"))
            .agg(F.ceil(F.max("n") / fanout).alias("n"), *slots)
            .withColumn("hash", F.sha2(F.concat_ws("", *_slots(fanout)), 256)))


def _with_path(nodes: DataFrame, parents: DataFrame | None, fanout: int) -> DataFrame:
    """Add ``path``: the siblings around a node, then around its parent, and
    so on up to the top of its tree."""
    nothing = F.array().cast(PATH)
    if parents is None:
        return nodes.withColumn("path", nothing)
    above = parents.select("tree", F.col("at").alias("parent"), F.col("path").alias("above"),
                           F.struct(*_slots(fanout)).alias("family"))
    own = F.col("at") % fanout
    children = [F.col("family")[f"slot{k}"] for k in range(fanout)]
    step = F.struct(F.concat_ws("", *[F.when(own > k, c) for k, c in enumerate(children)]).alias("before"),
                    F.concat_ws("", *[F.when(own < k, c) for k, c in enumerate(children)]).alias("after"))
    return (nodes.withColumn("parent", F.floor(F.col("at") / fanout)).join(above, ["tree", "parent"], "left")
            .withColumn("path", F.when(F.col("above").isNull(), nothing)
                        .otherwise(F.concat(F.array(step), F.col("above"))))
            .drop("parent", "above", "family"))


def _grow(nodes: DataFrame, widest: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """All trees over ``nodes``, of which the largest has ``widest``: the
    nodes with their ``path``, and each tree's top (``tree``, ``hash``)."""
    levels = [nodes]
    while widest > 1:
        levels.append(save(_parents(levels[-1], fanout), "tree-level"))
        widest = -(-widest // fanout)
    tops = reduce(DataFrame.union, [x.where("n = 1").select("tree", "hash") for x in levels])
    parents = None
    for level in reversed(levels[1:]):
        parents = save(_with_path(level, parents, fanout), "tree-paths")
    return _with_path(nodes, parents, fanout), tops


def merkle_manifest(rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id",
                    group_col: str = "source", fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``path`` to every
    row; input columns of these names are replaced.

    ``rows`` should hold digests rather than texts, since they are sorted:
    ``leaf_col`` is a row's hash and must not be null. Groups and ids are in
    ascending order, nulls first, strings by their bytes; rows with equal ids
    follow each other by leaf. Consecutive runs of ``fanout`` nodes have one
    parent, also the last run, which may be a single node. A group of one row
    has that row's leaf as subroot. An empty table gives an empty result.

    ``path`` is an array from leaf to root of the siblings ``before`` and
    ``after`` the node, concatenated; ``fold_path`` recomputes the root.
    """
    rows = rows.drop(*{"subroot", "root", "path"} - {leaf_col, id_col, group_col})
    keys = rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                       F.col(leaf_col).alias("hash"), whole_row(rows).alias("row"))
    ranked, _ = ranked_with_total(keys, ["group", "id", "hash"])
    groups = save(ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count("*").alias("n")),
                  "groups")
    trees = groups.withColumnRenamed("group", "of")
    leaves = ranked.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "tree", (F.col("rank") - F.col("tree")).alias("at"), "n", "hash")
    leaves, subroots = _grow(save(leaves, "leaves"), groups.agg(F.max("n")).first()[0] or 0, fanout)

    # A tree's number is the rank of its first row, so it orders the groups.
    ranked, total = ranked_with_total(subroots.withColumnRenamed("tree", "of"), ["of"], rank_col="at")
    subroots, top = _grow(ranked.select("of", F.lit(0).alias("tree"), "at", F.lit(total).alias("n"), "hash"),
                          total, fanout)
    root = top.first()
    subroots = save(subroots.select(F.col("of").alias("tree"), F.col("hash").alias("subroot"),
                                    F.col("path").alias("group_path")), "subroots")
    return leaves.join(subroots, "tree").select(
        "row.*", "subroot", F.lit(root and root["hash"]).cast("string").alias("root"),
        F.concat("path", "group_path").alias("path"))


def check_received(docs: DataFrame, received_text: str = "received_text",
                   fanout: int = FANOUT) -> DataFrame:
    """Record documents in a manifest and check the texts that were received
    for them against it.

    ``docs`` has the ``RECORDED`` columns and the text as received; other
    columns are left out. Returns per row ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (digest of all siblings up to the root),
    ``folded_root`` (from the received text along the recorded path) and
    ``verified``. Any column may be null; a null text differs from an empty one.
    """
    received = row_digest(*[F.col(received_text if c == "text" else c) for c in RECORDED])
    digests = docs.select("doc_id", "source", row_digest(*map(F.col, RECORDED)).alias("leaf"),
                          F.when(~F.col("text").eqNullSafe(F.col(received_text)), received).alias("changed"))
    proved = merkle_manifest(save(digests, "row-digests"), fanout=fanout).withColumn(
        "folded_root", fold_path(F.coalesce("changed", "leaf"), F.col("path")))
    return proved.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
