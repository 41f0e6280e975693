"""Near-duplicate vectors: cells of a spherical k-means, compared block by block.

Every vector lies in the cell of its nearest centroid. Two vectors of a cosine
of ``least_cosine`` or more may lie on both sides of the border between two
cells, so a vector also visits each cell of a smaller number whose border is so
near that a partner can lie behind it: no pair is missed. Cells are cut into
blocks, and a task multiplies one block with some of its visitors. It passes on
how many partners each vector has and a tree over the linked ones, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.text import table
from barwise.session import materialize

# The centroids are fitted on about this many vectors, chosen by a hash.
SAMPLE = 20_000
# One cell for so many vectors, within these bounds.
CELL_VECTORS, CELLS = 50_000, (8, 2048)
# Numbers in a block of vectors: 4096 vectors of 64. Visitors come in groups of so many blocks.
BLOCK_NUMBERS, VISITING_BLOCKS = 1 << 18, 16
NODE = "struct<id: long, mark: long>"


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one width as rows of length 1 in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: centroids of length 1 with large cosines to their vectors."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(rounds):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (rows @ centroids.T).argmax(axis=1), rows)
        sizes = np.sqrt((sums ** 2).sum(axis=1, keepdims=True))
        centroids = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def cells_to_visit(rows: np.ndarray, centroids: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of each vector, and the cells of smaller numbers that may hold partners.

    A partner behind the border to another cell is as far from the vector as the
    border at least. Both have length 1, so the vector's distance from the
    border is at most the sine of the angle between them.
    """
    near = rows @ centroids.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-18))[own]
    border = (near[np.arange(len(rows)), own][:, None] - near) / apart
    reach = np.sqrt(1 - least_cosine ** 2) if least_cosine > 0 else 1.0
    return own, (border <= reach + 1e-9) & (np.arange(len(centroids)) < own[:, None])


def _tree(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a link matrix, a row of its component that all of it shares; -1 without links."""
    rows, columns = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for root in np.flatnonzero(near.any(axis=1)).tolist():
        front = np.array([root]) if rows[root] < 0 else np.empty(0, np.int64)
        rows[front] = root
        while len(front):
            reached = np.flatnonzero(near[front].any(axis=0) & (columns < 0))
            columns[reached] = root
            front = np.flatnonzero(near[:, reached].any(axis=1) & (rows < 0)) if len(reached) else reached
            rows[front] = root
    return rows, columns


def _compared(home: pa.Table, visitors: pa.Table, least_cosine: float, inner: bool) -> pa.Table:
    """Partners of each vector among the others, and a vector that its component shares: node, links, root."""
    nodes, links, roots = [], [], []

    def compare(a: pa.Table, b: pa.Table, same: bool) -> None:
        near = unit_rows(a["x"].combine_chunks()) @ unit_rows(b["x"].combine_chunks()).T >= least_cosine
        if same:
            np.fill_diagonal(near, False)
        own = a["node"].combine_chunks()
        sides = ((a, near @ b["copies"].to_numpy().astype(float)), (b, a["copies"].to_numpy().astype(float) @ near))
        if same:
            np.fill_diagonal(near, near.any(axis=1))  # row and column are one vector, which the tree has to know
        for (side, found), root in list(zip(sides, _tree(near), strict=True))[:1 if same else 2]:
            kept = np.flatnonzero(root >= 0)
            nodes.append(side["node"].combine_chunks().take(pa.array(kept)))
            links.append(found[kept].astype(np.int64))
            roots.append(own.take(pa.array(root[kept])))

    if inner and len(home) > 1:
        compare(home, home, True)
    for at in range(0, len(visitors) if len(home) else 0, 4096):
        compare(home, visitors.slice(at, 4096), False)
    schema = pa.schema([("node", home.schema.field("node").type), ("links", pa.int64()), ("root", home.schema.field("node").type)])
    if not nodes:
        return schema.empty_table()
    return pa.table([pa.concat_arrays(nodes), pa.array(np.concatenate(links)), pa.concat_arrays(roots)], schema=schema)


def _cells(vectors: DataFrame, centroids: dict[int, np.ndarray], least_cosine: float) -> DataFrame:
    """Add ``cell`` and ``visits``."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("struct<cell: int, visits: array<int>>")
    def of(column: pa.Array) -> pa.Array:
        widths = column.value_lengths().to_numpy(zero_copy_only=False)
        cell, visits = np.zeros(len(column), np.int32), [[]] * len(column)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            if width in shared.value:
                cell[own], to = cells_to_visit(unit_rows(column.take(pa.array(own))), shared.value[width], least_cosine)
                for k, row in zip(own.tolist(), to, strict=True):
                    visits[k] = np.flatnonzero(row).tolist()
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(visits, pa.list_(pa.int32()))], ["cell", "visits"])

    return vectors.withColumn("to", of("x")).select("*", "to.cell", "to.visits").drop("to")


def _groups(vectors: DataFrame) -> DataFrame:
    """One row for all vectors that are equal in label and components: node, label, x, copies."""
    return vectors.groupBy("mark", "mark2").agg(
        F.struct(F.min("vec_id").alias("id"), F.col("mark")).cast(NODE).alias("node"), F.first("label").alias("label"),
        F.first("x").alias("x"), F.count("*").alias("copies"))


def _links(groups: DataFrame, least_cosine: float) -> DataFrame:
    """(node, links, root) from every comparison in which a vector has partners."""
    spark = groups.sparkSession
    total = groups.count()
    share = min(1.0, SAMPLE / max(1, total))
    sample = groups.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("x").limit(2 * SAMPLE).toArrow()["x"].combine_chunks()
    widths = sample.value_lengths().to_numpy(zero_copy_only=False)
    count = int(np.clip(total // CELL_VECTORS, *CELLS))
    centroids = {w: fit_centroids(unit_rows(sample.filter(pa.array(widths == w))), count) for w in np.unique(widths).tolist()}

    rows = _cells(groups, centroids, least_cosine).withColumn("width", F.size("x"))
    rows = materialize(rows.withColumn("hash", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 30))))
    # Sizes of cells and labels are few rows as a rule; the planner picks the join by their size.
    sizes = rows.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") * F.col("width") / BLOCK_NUMBERS).alias("blocks"))
    labels = rows.groupBy("label", "width").agg(F.ceil(F.count("*") * F.col("width") / (BLOCK_NUMBERS * VISITING_BLOCKS)).alias("parts"))
    part_of = lambda hash_, count: F.floor(hash_ * F.col(count) / (1 << 30)).cast("int")
    placed = rows.join(sizes, ["label", "width", "cell"]).join(labels, ["label", "width"]).withColumn("block", part_of(F.col("hash"), "blocks"))
    # Visitors of a block come in parts, each a task of its own with a copy of the block.
    part = part_of(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 30)), "parts")
    keys, columns = ["label", "width", "cell", "block", "part"], ["node", "x", "copies"]
    home = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))).select(*keys, *columns)
    inside = placed.filter("block > 0").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("block") - 1)))
    beyond = (placed.select("label", "width", F.explode("visits").alias("cell"), part.alias("part"), *columns)
              .join(sizes, ["label", "width", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))))
    visitors = beyond.select(*keys, *columns).unionByName(
        inside.select("label", "width", "cell", F.col("to").alias("block"), part.alias("part"), *columns))

    def compare(key: tuple, home: pa.Table, visitors: pa.Table) -> pa.Table:
        return _compared(home, visitors, least_cosine, inner=key[-1].as_py() == 0)

    visitors = visitors.toDF(*visitors.columns)  # columns of its own, so that the two sides can be told apart
    return home.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInArrow(compare, f"node {NODE}, links long, root {NODE}")


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Groups of similar vectors: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Vectors of one label and width are linked at a cosine of ``least_cosine``
    (above 0) or more. ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable, and the row of that id is
    kept. A null label or id, and a vector that is null, empty, all zero or has
    null or non-finite components, links with nothing. Repeated rows count once;
    of an id with several vectors, each has a row. An empty table gives no rows.
    """
    x = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(x, lambda v: v != 0)
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    # Adding 0 turns -0 into 0. Two hashes name equal vectors of a label.
    x = F.when(F.coalesce(usable, F.lit(False)), F.transform(x, lambda v: v + F.lit(0).cast("float")))
    rows = vectors.select("vec_id", "label", x.alias("x")).distinct()
    rows = materialize(rows.withColumn("mark", F.xxhash64("label", "x")).withColumn("mark2", F.xxhash64("x", "label", F.lit(7))))
    groups = materialize(_groups(rows.filter(F.col("x").isNotNull())))
    found = materialize(_links(groups, least_cosine))
    roots = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = groups.select("mark", "mark2", "node", "copies").join(links, "node", "left").join(roots, "node", "left").select(
        "mark", "mark2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root.id", "node.id").alias("component_id"))
    single = rows.filter(F.col("x").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.filter(F.col("x").isNotNull()).join(facts, ["mark", "mark2"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar vectors of the whole ``embeddings`` table."""
    return similar_vectors(table(spark, data_dir, "embeddings"))
