"""A manifest of a dataset as a Merkle tree, by which any row can be verified alone.

Every row is a leaf. In each tree (one a source), runs of 16 neighbours become one
node until a single one is left; the sources' tops form a tree of their own, whose top is the
root. The tree is persistent: a changed leaf makes a version that shares every
untouched node and copies only the leaf's ancestors. Tasks hold aligned blocks of 4096
nodes. Each block's top is a node of the next table up, and a version goes on from its
block along the path stored there.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import number_rows, store
from marketlens.session import reliable_checkpoint

WIDTH = 16
BLOCK_LEVELS = 3
BLOCK = WIDTH**BLOCK_LEVELS
PATH = "path array<struct<left: string, right: string>>"
TOPS = "tree string, place long, digest string, total long"
PLACED = f"tree string, place long, digest string, subroot string, root string, {PATH}"
ROWS = f"doc string, digest string, subroot string, root string, {PATH}, changed string, changed_root string"


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def digest_of(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(digest_of(c.digest for c in children), children)


def grow(digests: Iterable[str], levels: int) -> Node:
    """The top of a tree with so many levels above the leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i : i + WIDTH])) for i in range(0, len(nodes), WIDTH)]
    return nodes[0]


def turns(place: int, levels: int) -> list[int]:
    """Which child to take at each level on the way from the top to a leaf."""
    return [place // WIDTH**level % WIDTH for level in reversed(range(levels))]


def with_leaf(node: Node, way: list[int], digest: str) -> Node:
    """A version of the tree with another leaf; nodes off its way are shared."""
    if not way:
        return Node(digest)
    at = way[0]
    return parent((*node.children[:at], with_leaf(node.children[at], way[1:], digest), *node.children[at + 1 :]))


def siblings(node: Node, way: list[int]) -> list[dict[str, str]]:
    """The digests left and right of a leaf and of each ancestor, from the leaf up."""
    found = []
    for at in way:
        digests = [c.digest for c in node.children]
        found.append({"left": "".join(digests[:at]), "right": "".join(digests[at + 1 :])})
        node = node.children[at]
    return found[::-1]


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes; null is a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _place(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add place, from 0 in every tree, and total, without sorting a tree in one task."""
    return number_rows(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order), ["tree"], "manifest")


def _levels(total: int) -> int:
    """Levels between the nodes of a block and its top, for a tree with so many nodes."""
    return sum(WIDTH**level < total for level in range(BLOCK_LEVELS))


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes, total = nodes.sort_values("place"), int(nodes["total"].iloc[0])
    top = grow(nodes["digest"], _levels(total)).digest
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["place"].iloc[0] // BLOCK, "digest": top, "total": -(-total // BLOCK)})


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and the tops of their blocks, again and again until every tree has one top."""
    tables = [leaves]
    while len(tables) == 1 or tables[-1].where("total > 1").limit(1).count():
        tables.append(reliable_checkpoint(_in_blocks(tables[-1].select("tree", "place", "digest", "total")).applyInPandas(_top, TOPS)))
    return tables


def _open_block(nodes: pd.DataFrame, above: pd.DataFrame) -> tuple[pd.DataFrame, Node, int]:
    """The block's nodes with their paths to the root, its tree and the tree's levels."""
    nodes, levels = nodes.sort_values("place"), _levels(int(nodes["total"].iloc[0]))
    top, upper = grow(nodes["digest"], levels), list(above["path"].iloc[0])
    nodes["path"] = [siblings(top, turns(place % BLOCK, levels)) + upper for place in nodes["place"]]
    return nodes.assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0]), top, levels


def _open_nodes(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    return _open_block(nodes, above)[0][["tree", "place", "digest", "subroot", "root", "path"]]


def _open_rows(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, top, levels = _open_block(nodes, above)
    upper, roots = above["path"].iloc[0], []
    for place, changed in zip(nodes["place"], nodes["changed"], strict=True):
        version = with_leaf(top, turns(place % BLOCK, levels), changed).digest
        for step in upper:
            version = digest_of((step["left"], version, step["right"]))
        roots.append(version)
    return nodes.assign(changed_root=roots)[["doc", "digest", "subroot", "root", "path", "changed", "changed_root"]]


def _descend(tables: list[DataFrame], above: DataFrame, open_leaves=_open_nodes, schema: str = PLACED) -> DataFrame:
    """Open the blocks from the top down; ``above`` has the path of every tree's top."""
    for depth in reversed(range(len(tables) - 1)):
        open_block, out = (open_leaves, schema) if depth == 0 else (_open_nodes, PLACED)
        tops = above.groupBy("tree", F.col("place").alias("block"))
        above = _in_blocks(tables[depth]).cogroup(tops).applyInPandas(open_block, out)
    return above


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    changes: Mapping[str, Column] | None = None,
    source: str = "source",
    doc: str = "doc_id",
) -> DataFrame:
    """One row for each row of ``docs``: its digest, its path to the root and the root after a change.

    Leaves are digests of ``fields``, ordered by ``doc`` within their source;
    sources are ordered by code point. Rows without a source form the first tree,
    rows without an id come first in theirs, and repeated rows are leaves of their own. An
    empty table gives an empty manifest. ``changes`` gives new values for some fields:
    changed is the leaf's digest with them and changed_root the root of the
    version in which only this leaf is changed.

    Returns doc (of its type in ``docs``), digest, subroot (the top of its source), root,
    path (digests left and right of the leaf and of each ancestor, from the leaf up), changed and changed_root.
    Other columns of ``docs`` play no part.
    """
    changes = changes or {}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),  # null before all others
        F.col(doc).alias("doc"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([changes.get(f, F.col(f)) for f in fields]).alias("changed"),
        F.monotonically_increasing_id().alias("tie"),  # spreads a row that repeats very often
    )
    # As text, ids pass through pandas unchanged even if some are null.
    tables = _climb(_place(store(leaves, "manifest"), ["doc", "digest", "tie"]).withColumn("doc", F.col("doc").cast("string")))
    tops = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _climb(_place(tops, ["source"]))
    root = sources[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH[5:]).alias("path"))
    found = _descend(sources, root).select("place", F.col("digest").alias("subroot"), "root", "path")
    above = sources[0].select("place", F.col("source").alias("tree")).join(found, "place").withColumn("place", F.lit(0).cast("long"))
    rows = _descend(tables, reliable_checkpoint(above), _open_rows, ROWS)
    return rows.withColumn("doc", F.col("doc").cast(docs.schema[doc].dataType))
