"""Near-duplicate embeddings from quantised tile products.

All vectors are compared with each other, a tile of vectors against a tile at a time. A tile product works
on 8-bit integers. Each vector carries the exact length of its quantisation error, which bounds how far a
product can be from the true cosine; only pairs that may reach the threshold are computed again in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrow import key_runs
from adpulse.operators.components import connected_components
from adpulse.workspace import written

TILE_VECTORS = 8192
_STRIP = 512
_EXACT_DIMENSIONS = 1024  # products of this many 8-bit pairs are exact in single precision


class QuantisedVectors:
    """Unit vectors with their 8-bit form and the length of what it leaves out."""

    def __init__(self, vectors: np.ndarray):
        scaled = vectors.astype(np.float64)
        scaled /= np.abs(scaled).max(axis=1, initial=0, keepdims=True)
        self.unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.step = np.abs(self.unit).max(axis=1) / 127
        self.codes = np.rint(self.unit / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.codes * self.step[:, None], axis=1) + 1e-12

    def links(self, other: QuantisedVectors, threshold: float) -> np.ndarray:
        """Which pairs have a cosine of at least the threshold."""
        out = np.zeros((len(self.unit), len(other.unit)), dtype=bool)
        for i in range(0, len(out), _STRIP):
            own = slice(i, i + _STRIP)
            products = np.zeros((len(self.unit[own]), len(other.unit)), dtype=np.float32)
            for d in range(0, self.codes.shape[1], _EXACT_DIMENSIONS):
                part = slice(d, d + _EXACT_DIMENSIONS)
                products += self.codes[own, part].astype(np.float32) @ other.codes[:, part].astype(np.float32).T
            # |x·y - x'·y'| <= |x - x'| + |y - y'| (1 + |x - x'|) for unit vectors x, y and their 8-bit forms
            slack = self.error[own, None] + other.error.max(initial=0) * (1 + self.error[own, None])
            least = (threshold - slack) / self.step[own, None] * (1 - 1e-6)
            rows, columns = np.nonzero(products * other.step.astype(np.float32) * np.float32(1 + 1e-5) >= least)
            for k in range(0, len(rows), 1 << 16):
                r, c = rows[k : k + (1 << 16)] + i, columns[k : k + (1 << 16)]
                near = np.einsum("ij,ij->i", self.unit[r], other.unit[c]) >= threshold
                out[r[near], c[near]] = True
        return out


def least_linked(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to, from each row and each column."""
    rows, columns, top = rows.copy(), columns.copy(), np.iinfo(np.int64).max
    while True:
        before = rows.copy(), columns.copy()
        for i in range(0, len(rows), _STRIP):
            own = links[i : i + _STRIP]
            rows[i : i + _STRIP] = np.minimum(rows[i : i + _STRIP], np.where(own, columns, top).min(axis=1, initial=top))
            columns = np.minimum(columns, np.where(own, rows[i : i + _STRIP, None], top).min(axis=0, initial=top))
        if (before[0] == rows).all() and (before[1] == columns).all():
            return rows, columns


def _tile_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """`a, b, n_links`: for each vector with links in a tile pair, the smallest id of its part and their number."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "pair"):
            ids, copies, column, itself = (run.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "copies", "is_column", "with_itself"))
            vectors = run.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            same = itself[0]
            left = np.flatnonzero(~column)
            right = left if same else np.flatnonzero(column)
            if not len(left) or not len(right):
                continue
            a = QuantisedVectors(vectors[left])
            links = a.links(a if same else QuantisedVectors(vectors[right]), threshold)
            if same:
                np.fill_diagonal(links, False)
            r, c = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
            links = links[np.ix_(r, c)]
            of_rows, of_columns = least_linked(links, ids[left[r]], ids[right[c]])
            found = [(ids[left[r]], of_rows, links @ copies[right[c]])]
            if not same:
                found.append((ids[right[c]], of_columns, copies[left[r]] @ links))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)], ["a", "b", "n_links"])

    rows = tiles.repartition("pair").sortWithinPartitions("pair")
    return rows.mapInArrow(linked, "a long, b long, n_links long")


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.95, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """Per row of `vec_id, embedding`: `vec_id, n_links, component_id, kept`.

    Vectors are linked if their cosine, in double precision, is at least `threshold`. n_links counts the
    other vectors linked directly; component_id is the smallest vec_id that links lead to, the row's own
    included, and `kept` marks the rows that have it. A vector that is null, empty, zero, or has null or
    non-finite components is linked with nothing, and so are vectors of different lengths. Equal vectors are
    compared once. Other columns are ignored. vec_id has to be unique; rows without one are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("embedding"))
    equal = rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = written(equal, "vectors")
    tiles = max(1, -(-classes.count() // tile_vectors))
    # Tile t meets the tiles from t on as rows, and those up to t as columns.
    placed = classes.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    pair = F.xxhash64(F.size("embedding"), F.least("tile", "other"), F.greatest("tile", "other"))
    paired = met.select(pair.alias("pair"), (F.col("tile") > F.col("other")).alias("is_column"), (F.col("tile") == F.col("other")).alias("with_itself"), "vec_id", "copies", "embedding")
    links = written(_tile_links(paired, threshold), "links")
    counts = links.groupBy("a").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("a", "vec_id")
    parts = connected_components(links.select("a", "b")).withColumnRenamed("id", "vec_id")
    own = classes.join(counts, "vec_id", "left").join(parts, "vec_id", "left")
    own = own.select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("root"))
    component = F.coalesce("root", "vec_id")
    found = rows.join(own, "embedding", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
