"""Near-duplicate vectors: sorted projection passes with neighbour windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from epiframe.llm.common import map_batches, partitions, stored
from epiframe.llm.components import connected_components


def _unit(rows: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    x = np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _window_groups(x: np.ndarray, window: int, threshold: float, block: int = 256) -> np.ndarray:
    """For each row, the first row it is tied to by links among neighbours at most ``window`` apart."""
    left, right = [], []
    for at in range(0, len(x), block):
        close = x[at:at + block] @ x[at:at + block + window].T >= threshold
        i, j = np.nonzero(close)
        ahead = (j > i) & (j <= i + window)
        left.append(i[ahead] + at)
        right.append(j[ahead] + at)
    i, j = np.concatenate(left), np.concatenate(right)
    top = np.arange(len(x))
    while True:
        before = top.copy()
        low = np.minimum(top[i], top[j])
        np.minimum.at(top, i, low)
        np.minimum.at(top, j, low)
        top = top[top]
        if np.array_equal(top, before):
            return top


def _linked(x: np.ndarray, y: np.ndarray, n: np.ndarray, threshold: float, rows: int = 256) -> np.ndarray:
    """For each row of x, the sum of ``n`` over the rows of y it is linked to."""
    return np.concatenate([(x[at:at + rows] @ y.T >= threshold) @ n for at in range(0, len(x), rows)])


def _angles(x: np.ndarray, y: np.ndarray, rows: int = 1024) -> Iterator[np.ndarray]:
    """Angles between all rows of x and of y, some rows of x at a time."""
    for at in range(0, len(x), rows):
        yield np.arccos(np.clip(x[at:at + rows] @ y.T, -1, 1))


def _links_by_cell(members: DataFrame, kind: str, threshold: float, block: int) -> DataFrame:
    """Count the links of every vector in large components: (node, links), to be summed by node.

    About one vector in ``block`` is a pivot, and each vector belongs to the
    cell of its nearest pivot. By the triangle inequality, the angle from a
    vector to a pivot and the radius of the pivot's cell often tell that the
    vector is linked to the whole cell, or to none of it. It only travels to
    the cells for which they don't. A vector counts as linked to itself.
    """
    shards = F.ceil(F.col("members") / (4 * block))
    members = members.withColumn("shard", F.pmod(F.xxhash64("node"), shards))
    # The smallest node names the component, so each component has a pivot.
    pivots = (members.where((F.pmod(F.hash("node"), F.lit(block)) == 0) | (F.col("node") == F.col("component")))
              .select(F.col("component").alias("whole"), F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("to"),
                      F.col("node").alias("cell"), F.col("vector").alias("pivot")))

    def settle(mine: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if mine.empty:  # no vector fell into this shard
            return pd.DataFrame()
        nearest, angle = [], []
        for part in _angles(_unit(mine["vector"].tolist(), kind), _unit(pivots["pivot"].tolist(), kind)):
            nearest.append(part.argmin(axis=1))
            angle.append(part.min(axis=1))
        return mine.assign(cell=pivots["cell"].to_numpy()[np.concatenate(nearest)], angle=np.concatenate(angle))

    place = ["component", "shard"]
    columns = "component long, shard long, node long, n long, vector binary"
    settled = stored(members.select(*place, "node", "n", "vector").groupBy(place).cogroup(pivots.groupBy("whole", "to"))
                     .applyInPandas(settle, f"{columns}, cell long, angle double"), "vector-settled")
    # A crowded cell is held in several parts; the first one carries the weight of the whole cell.
    cells = settled.groupBy("component", "cell").agg(
        F.max("angle").alias("radius"), F.sum("n").alias("weight"), F.ceil(F.count("*") / (2 * block)).alias("parts"))
    cells = stored(cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                   .withColumn("weight", F.when(F.col("part") == 0, F.col("weight")).otherwise(0))
                   .withColumn("id", F.monotonically_increasing_id()), "vector-cells")

    limit, slack = float(np.arccos(threshold)), 1e-6  # rounding of angles never decides

    def visit(mine: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        if mine.empty:
            return pd.DataFrame()
        radius, weight, ids = (cells[c].to_numpy() for c in ("radius", "weight", "id"))
        links, open_ = [], []
        for part in _angles(_unit(mine["vector"].tolist(), kind), _unit(cells["pivot"].tolist(), kind)):
            whole = part + radius <= limit - slack
            links.append(whole @ weight)
            open_ += [ids[row] for row in ~whole & (part - radius <= limit + slack)]
        return mine.assign(links=np.concatenate(links), cells=open_)

    visits = stored(settled.select(*place, "node", "n", "vector").groupBy(place)
                    .cogroup(pivots.join(cells.drop("component"), "cell").groupBy("whole", "to"))
                    .applyInPandas(visit, f"{columns}, links long, cells array<long>"), "vector-visits")
    visitors = visits.select(F.explode("cells").alias("id"), "shard", "node", "vector")
    residents = (settled.join(cells, ["component", "cell"]).where("part = pmod(hash(node), parts)").select("id", "n", "vector")
                 .join(visits.select(F.explode("cells").alias("id"), F.col("shard").alias("to")).distinct(), "id")
                 .withColumnRenamed("id", "home"))

    def compare(visitors: pd.DataFrame, residents: pd.DataFrame) -> pd.DataFrame:
        x, y = (_unit(side["vector"].tolist(), kind) for side in (visitors, residents))
        return pd.DataFrame({"node": visitors["node"], "links": _linked(x, y, residents["n"].to_numpy(), threshold)})

    return visits.select("node", "links").union(
        visitors.groupBy("id", "shard").cogroup(residents.groupBy("home", "to"))
        .applyInPandas(compare, "node long, links long"))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, passes: int = 12, window: int = 512,
                 bits: int = 48, seed: int = 5, block: int = 8192) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, computed in double precision.

    Each pass gives every vector a code, one bit for each of ``bits`` random
    hyperplanes, sorts all vectors by code and compares each with the next
    ``window``. Verified pairs are united into components. Passes with new
    hyperplanes go on until ``passes`` in a row join no further components, so
    their number grows with the table and with how crowded its topics are.
    Then links are counted within every component, so groups wider than the
    window get all of theirs; those of more than ``block`` vectors are split
    into cells (``_links_by_cell``). The search is random: a
    close pair can be missed if it would join two components and none of the
    passes brings them near each other.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept, one row per vec_id. Vectors that are
    null or zero, or hold null or non-finite components, link with nothing;
    nor do vectors of different lengths. Equal vectors are compared once.
    Rows without a vec_id are left out, repeated ones count once.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType == T.FloatType() else "<f8"
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding").dropDuplicates(["vec_id"])
    sound = (F.col("embedding").isNotNull() & F.exists("embedding", lambda v: v != 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    distinct = rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))

    def raw(batch: pa.RecordBatch) -> dict[str, object]:
        return {"node": batch.column("node"), "n": batch.column("n"),
                "vector": pa.array([np.asarray(v.values, kind).tobytes() for v in batch.column("embedding")], pa.binary())}

    nodes = stored(map_batches(distinct, "node long, n long, vector binary", raw), "vectors")

    def coder(turns: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                each = batch.column("vector").to_pylist()
                sizes = np.array([len(v) for v in each])
                for size in np.unique(sizes):
                    here = np.flatnonzero(sizes == size)
                    part = batch.take(pa.array(here))
                    x = _unit([each[i] for i in here], kind)
                    for k in turns:
                        planes = np.random.default_rng([seed, k]).standard_normal((x.shape[1], bits))
                        codes = (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)[::-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(x), k, np.int32)), pa.array(codes), part.column("node"),
                             part.column("component"), part.column("vector")],
                            ["turn", "code", "node", "component", "vector"])
        return code

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []  # the window before the batch
        for batch in batches:
            now = last + list(zip(batch.column("turn").to_pylist(), batch.column("vector").to_pylist(),
                                  batch.column("component").to_pylist()))
            groups = np.array([(turn, len(vector)) for turn, vector, _ in now])
            cuts = np.flatnonzero((np.diff(groups, axis=0) != 0).any(axis=1)) + 1 if len(now) else []
            a, b = [], []
            for start, end in zip([0, *cuts], [*cuts, len(now)]):
                if end - start > 1:
                    component = np.array([r[2] for r in now[start:end]])
                    top = _window_groups(_unit([r[1] for r in now[start:end]], kind), window, threshold)
                    joined = np.flatnonzero(component != component[top])
                    a.append(component[joined])
                    b.append(component[top[joined]])
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*s, none])) for s in (a, b)], ["a", "b"])
            last = now[-window:]

    order = ["turn", F.length("vector"), "code", "node"]
    tied = nodes.select("node", F.col("node").alias("component")).where("false")
    for first in count(0, passes):
        placed = nodes.join(tied, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "vector")
        links = stored(placed.mapInArrow(coder(range(first, first + passes)),
                                         "turn int, code long, node long, component long, vector binary")
                       .repartitionByRange(partitions(vectors), *order).sortWithinPartitions(*order)
                       .mapInArrow(compare, "a long, b long").distinct(), "vector-joins")
        if not links.head(1):
            break
        tied = stored(connected_components(tied.toDF("a", "b").union(links), "vector-links"), "vector-components")

    sizes = tied.groupBy("component").agg(F.count("*").alias("members"))
    members = stored(nodes.join(tied, "node").join(sizes, "component"), "vector-members")

    def count_links(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _unit(pdf["vector"].tolist(), kind)
        return pd.DataFrame({"node": pdf["node"], "links": _linked(x, x, pdf["n"].to_numpy(), threshold)})

    small = (members.where(F.col("members") <= block).groupBy("component")
             .applyInPandas(count_links, "node long, links long"))
    counted = (small.union(_links_by_cell(members.where(F.col("members") > block), kind, threshold, block))
               .groupBy("node").agg(F.sum("links").alias("links")))
    found = (distinct.join(tied, "node", "left").join(counted, "node", "left")
             .select("embedding", (F.coalesce("links", "n") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(found, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
