"""Near-duplicate vectors: every pair with a cosine similarity of at least a threshold.

Comparing all pairs is out of reach, so only vectors that lie in the same
spherical cap are compared.  The caps are centred on the directions of random
product codes: space is rotated at random and cut into blocks, each block has a
codebook, and every combination of one codeword per block is a direction.  A
vector belongs to each direction whose inner product with it exceeds a bound;
because that product is a sum over blocks, the exceeding combinations are found
by extending promising first codewords (list decoding), without touching the
other directions.  Directions of one code are not independent, so several codes
with rotations of their own are used; a pair at the threshold then shares no
cap about once in some thousand cases, a closer pair less often still.

The cap size follows the number of vectors, which keeps the expected number of
unrelated vectors in a cap constant.  Identical vectors are one class with a
multiplicity.  The members of a cap are compared in blocks of bounded size, and
a block reports counts and a spanning set of links for its vectors, not the
pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.blocks import complete_runs, in_runs, meeting_blocks, only_meeting, spanning_roots
from dunlin.llm.components import component_ids
from dunlin.llm.stored import stored
from dunlin.llm.word_hashing import mix
from dunlin.sources.files import read_table

CODES = 10
#: Caps of each code that a pair at the threshold shares on average.
SHARED_CAPS_PER_CODE = 2.5
#: Unrelated vectors expected in one cap.
CHANCE_MEMBERS = 0.25
#: Members of a cap that are compared with as many others at once.
BLOCK_ROWS = 1024


def _cap_sizes(dimensions: int, share: float, threshold: float) -> tuple[float, float]:
    """The inner product that a ``share`` of random unit vectors exceeds, and the share of pairs that both do.

    The pairs are at the threshold's angle.  Both shares are integrals over the
    density of one coordinate of a random unit vector.
    """
    def coordinate(d: int, points: int) -> tuple[np.ndarray, np.ndarray]:
        x = (np.arange(points) + 0.5) * 2 / points - 1
        density = np.exp((d - 3) / 2 * np.log1p(-x**2))
        return x, density / density.sum()

    x, density = coordinate(max(dimensions, 3), 200_000)
    beyond = np.cumsum(density[::-1])[::-1]
    bound = x[min(np.searchsorted(-beyond, -share), len(x) - 1)]
    y, weight = coordinate(max(dimensions - 1, 3), 4_000)
    tail = np.append(np.cumsum(weight[::-1])[::-1], 0.0)
    x, density = x[x >= bound], density[x >= bound]
    least = (bound - threshold * x) / np.sqrt((1 - threshold**2) * (1 - x**2))
    return float(bound), float(density @ tail[np.searchsorted(y, least)])


class ProductCode:
    """Directions made of one codeword for each half of a rotated space, and the bound that a member exceeds."""

    def __init__(self, dimensions: int, vectors: int, threshold: float, seed: int):
        half = max(2, math.ceil(dimensions / 2))
        bound, both = _cap_sizes(2 * half, min(0.02, CHANCE_MEMBERS / max(vectors, 1)), threshold)
        self.size = max(2, math.ceil(math.sqrt(SHARED_CAPS_PER_CODE / both)))
        self.bound = bound * math.sqrt(2)
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((2 * half, 2 * half)))[0][:dimensions]
        codes = rng.standard_normal((2, self.size, half))
        self.first, self.second = codes / np.linalg.norm(codes, axis=2, keepdims=True)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (vector index, direction) whose product exceeds the bound."""
        turned = unit @ self.rotation
        half = turned.shape[1] // 2
        one, two = turned[:, :half] @ self.first.T, turned[:, half:] @ self.second.T
        vector, code = np.nonzero(one >= self.bound - two.max(axis=1, keepdims=True))
        at, other = np.nonzero(two[vector] >= (self.bound - one[vector, code])[:, None])
        return vector[at], code[at] * self.size + other


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _caps_of(codes: list[ProductCode], vectors: pd.Series) -> pd.Series:
    """The caps of each vector over all codes, as 32-bit numbers in ascending order."""
    found = [np.zeros(0, np.int32) for _ in range(len(vectors))]
    for start in range(0, len(vectors), 64):
        unit = _unit(vectors.iloc[start: start + 64])
        rows, caps = [], []
        for k, code in enumerate(codes):
            row, cap = code.decode(unit)
            rows.append(row)
            caps.append(mix(cap.astype(np.uint64) * np.uint64(CODES) + np.uint64(k)).astype(np.uint32).view(np.int32))
        rows, caps = np.concatenate(rows), np.concatenate(caps)
        order = np.lexsort((caps, rows))
        for i, own in enumerate(np.split(caps[order], np.searchsorted(rows[order], np.arange(1, len(unit))))):
            found[start + i] = np.unique(own)
    return pd.Series(found)


def _met_before(caps: list[np.ndarray], cap: int) -> np.ndarray:
    """For each pair of members, whether they also share a cap with a smaller number."""
    lengths = [int(np.searchsorted(c, cap)) for c in caps]
    names, column = np.unique(np.concatenate([c[:n] for c, n in zip(caps, lengths)]), return_inverse=True)
    member_of = np.zeros((len(caps), len(names)), np.float32)
    member_of[np.repeat(np.arange(len(caps)), lengths), column] = 1
    return member_of @ member_of.T > 0


def _links_in_caps(threshold: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in complete_runs(batches, "cap"):
            yield _compare_runs(rows, bounds, threshold)
    return compare


def _compare_runs(rows: pd.DataFrame, bounds: list[int], threshold: float) -> pd.DataFrame:
    found = []
    unit, ids, copies, cap = _unit(rows["vector"]), *(rows[c].to_numpy() for c in ("id", "copies", "cap"))
    caps = rows["caps"].tolist()
    for start, end in zip(bounds, bounds[1:]):
        own = slice(start, end)
        linked = unit[own] @ unit[own].T >= threshold
        np.fill_diagonal(linked, False)
        if linked.any():
            linked = only_meeting(linked, rows.iloc[own])
            new = linked & ~_met_before(caps[start:end], cap[start])
            found.append((ids[own], new @ copies[own], ids[own][spanning_roots(linked)]))
    ids, links, roots = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    frame = pd.DataFrame({"id": ids, "links": links, "root": roots})
    return frame.groupby(["id", "root"], as_index=False)["links"].sum()[["id", "links", "root"]]


def _usable(vector: str) -> Column:
    """A vector with a direction: not NULL, not all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   threshold: float = 0.95, seed: int = 11) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` (other vectors with cosine >= threshold) and ``component_id``.

    The component id is the smallest id reachable by links, the vector's own
    included.  Vectors that are NULL, empty, zero, or hold NULL or non-finite
    components link with nothing, and neither do vectors of different lengths.
    Identical vectors always link.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    classes = stored(rows.where(_usable("vector")).groupBy("vector")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    result = rows.select("id", F.when(_usable("vector"), F.col("vector")).alias("vector"))
    links = None
    for dimensions, count in sorted(tuple(r) for r in classes.groupBy(F.size("vector")).count().collect()):
        found = _links_of_one_length(classes.where(F.size("vector") == dimensions), dimensions, count, threshold, seed)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return result.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = stored(links, "vector-links")
    components = component_ids(links, "id", "root")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.join(counts, "id", "left").join(components, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    return (result.join(stored(found, "vector-classes"), "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _links_of_one_length(classes: DataFrame, dimensions: int, count: int, threshold: float, seed: int) -> DataFrame:
    codes = [ProductCode(dimensions, count, threshold, seed + k) for k in range(CODES)]

    @F.pandas_udf("array<int>")
    def caps_of(vectors: pd.Series) -> pd.Series:
        return _caps_of(codes, vectors)

    members = stored(classes.repartition("id").withColumn("caps", caps_of("vector")), "caps")
    placed = meeting_blocks(members.select("id", F.explode("caps").alias("cap")), "cap", BLOCK_ROWS)
    return (in_runs(placed.join(members, "id"), "cap")
            .mapInPandas(_links_in_caps(threshold), "id long, links long, root long"))


def linked_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all vectors of ``embeddings``: links, component and whether the vector is kept."""
    linked = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))
