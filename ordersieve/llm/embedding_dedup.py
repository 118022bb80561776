"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Equal vectors are found by a digest and compared once. The others are dealt to a
few large blocks, label by label, and a task compares two blocks, so a vector is
sent only as often as its label has blocks. Inside a task, vectors are put into
the cell of their nearest centre, and a cell is compared only with the vectors
that are close enough to its border. Only link counts and spanning links leave
a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.components import connected_components
from ordersieve.llm.workers import leaves_no_memory
from ordersieve.session import materialize

#: Vectors that are compared with each other at once.
TILE = (1_024, 8_192)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """k unit centres that maximise the cosine of each vector to its nearest centre."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:k]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _units(vectors: np.ndarray) -> np.ndarray:
    """The rows with length 1, in double precision."""
    x = vectors.astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@leaves_no_memory
def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors with a digest that is equal for equal directions."""
    for batch in batches:
        vectors = batch["embedding"]
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        digests = np.full(len(sizes), None, object)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            found = values[starts[rows][:, None] + np.arange(size)]
            usable = np.isfinite(found).all(axis=1) & found.any(axis=1)
            # A zero has no sign.
            units = _units(found[usable]) + 0.0
            digests[rows[usable]] = [blake2b(unit.tobytes(), digest_size=16).digest() for unit in units]
        batch = batch.append_column("digest", pa.array(digests, pa.binary()))
        yield batch.filter(batch["digest"].is_valid())


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of each one's group, after linking a with b."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _compare(centres: np.ndarray, min_cosine: float):
    """Links between two blocks of a label, or within one, as counts and spanning links.

    Two linked vectors are at most a chord of length sqrt(2 - 2 * min_cosine)
    apart, so a vector linked into a cell is no further than that from the
    border between its own cell and that one. Products are taken in single
    precision; pairs near the limit are decided in double precision.
    """
    chord = np.sqrt(2 - 2 * min_cosine)
    slack = 1e-5 + 2e-7 * centres.shape[1]
    small = centres.astype(np.float32)

    def run(table: pa.Table) -> pa.Table:
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        units = np.empty(vectors.shape, np.float32)
        home, nearest = np.empty(len(table), np.int64), np.empty(len(table), np.float32)
        for i in range(0, len(table), TILE[1]):
            part = slice(i, i + TILE[1])
            units[part] = _units(vectors[part])
            near = units[part] @ small.T
            home[part], nearest[part] = near.argmax(axis=1), near.max(axis=1)
        one, other = table["one"][0].as_py(), table["other"][0].as_py()
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        left = np.flatnonzero(block == one)
        left = left[np.argsort(home[left], kind="stable")]
        right = left if one == other else np.flatnonzero(block == other)
        right_units, right_home, right_nearest = units[right], home[right], nearest[right]
        n, root = np.zeros(len(table)), np.arange(len(table))
        ends = np.flatnonzero(np.diff(home[left], append=-1)) + 1
        for start, end in zip([0, *ends], ends):
            cell = home[left[start]]
            behind = right_nearest - right_units @ small[cell]
            gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres[cell]))
            reached = np.flatnonzero(behind <= gaps[right_home] * chord + slack)
            for i in range(start, end, TILE[0]):
                rows = np.arange(i, min(i + TILE[0], end))
                # Within a block, each vector meets those that come after it.
                met = reached[np.searchsorted(reached, i):] if one == other else reached
                for j in range(0, len(met), TILE[1]):
                    columns = met[j:j + TILE[1]]
                    cosines = units[left[rows]] @ right_units[columns].T
                    linked = cosines >= min_cosine - slack
                    if one == other and columns[0] <= rows[-1]:
                        linked &= columns[None, :] > rows[:, None]
                    if not linked.any():
                        continue
                    close = np.nonzero(linked & (cosines < min_cosine + slack))
                    for k in range(0, len(close[0]), TILE[1]):
                        r, c = close[0][k:k + TILE[1]], close[1][k:k + TILE[1]]
                        exact = (_units(vectors[left[rows[r]]]) * _units(vectors[right[columns[c]]])).sum(axis=1)
                        linked[r, c] = exact >= min_cosine
                    r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                    linked = linked[np.ix_(r, c)]
                    a, b = left[rows[r]], right[columns[c]]
                    n[a] += linked @ copies[b].astype(float)
                    n[b] += copies[a].astype(float) @ linked
                    # One link each first, so that few are left where all are linked with all.
                    root = _merge(root, a, b[linked.argmax(axis=1)])
                    r, c = np.nonzero(linked & (root[a][:, None] != root[b][None, :]))
                    root = _merge(root, a[r], b[c])
        found = np.flatnonzero(n)
        ids = table["id"].to_numpy()
        return pa.table({"id": ids[found], "n": n[found].astype(np.int64), "to": ids[root[found]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, *, min_cosine: float = 0.93, sample: int = 50_000,
                           sample_numbers: int = 20_000_000, cell_vectors: int = 2_000, max_cells: int = 4_096,
                           block: int = 100_000, block_numbers: int = 25_000_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors with equal, non-null labels are linked when their cosine is at
    least ``min_cosine``; component_id is the smallest vec_id reachable and
    kept marks it. Centres are fitted on at most ``sample`` vectors with at most
    ``sample_numbers`` components in all; all vectors are compared. There are as
    many cells as leave one about ``cell_vectors`` vectors of a label. No link
    across a border is missed.
    Equal vectors are compared once and counted as often as they occur.

    A label is cut into blocks of about ``block`` vectors, but into four at most
    unless they would hold more than ``block_numbers`` components: every vector
    is sent once for each block of its label.

    Only vec_id, embedding and label are read. Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, as do null
    labels. Vectors of different lengths are an error. Rows with a null vec_id
    are left out. Repeated rows each give a row and count as linked with each
    other.
    """
    number = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    rows = vectors.select("vec_id", F.col("embedding").cast(f"array<{number}>").alias("embedding"),
                          F.col("label").cast("string").alias("label")).where("vec_id is not null")
    usable = rows.where("label is not null and embedding is not null").mapInArrow(
        _with_digests, f"vec_id bigint, embedding array<{number}>, label string, digest binary")
    digests = materialize(usable.select("vec_id", "label", "digest", F.size("embedding").alias("length")), "digests")
    classes = materialize(digests.groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.max("length").alias("length")), "classes")
    repeated = classes.where("copies > 1").drop("length")
    members = digests.join(repeated, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("id", "vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    # Size of the label that a vector has on average, so that few large labels count and many small ones don't.
    label_sizes = classes.groupBy("label").agg(F.count("*").alias("n"), F.min("length").alias("low"), F.max("length").alias("high"))
    sizes = label_sizes.agg(F.sum("n").alias("total"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
                            F.min("low").alias("low"), F.max("high").alias("high")).first()
    if sizes["total"]:
        length = sizes["high"]
        if sizes["low"] != length:
            raise ValueError(f"vectors have different lengths: {sizes['low']} and {length}")
        points = max(1, min(sample, sample_numbers // length))
        # Few vectors are sorted for the sample, and more than it takes.
        share = min(1.0, max(2 * points, 1_000) / sizes["total"])
        drawn = F.xxhash64("vec_id")
        fitted = usable.where(F.pmod(drawn, F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["label", "digest"])
        fitted = fitted.orderBy(drawn).limit(points).select("embedding").toArrow()["embedding"].combine_chunks()
        fitted = _units(fitted.flatten().to_numpy().reshape(-1, length))
        cells = int(sizes["squares"] / sizes["total"] / cell_vectors)
        centres = spherical_kmeans(fitted, max(1, min(max_cells, len(fitted), cells)))
        largest = max(1, block_numbers // length)
        blocks = F.greatest(F.least(F.ceil(F.col("n") / block), F.lit(4)), F.ceil(F.col("n") / largest)).cast("int")
        blocks = materialize(label_sizes.select("label", blocks.alias("blocks")), "blocks")
        distinct = usable.groupBy("label", "digest").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector"))
        dealt = distinct.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        meetings = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "label", "id", "copies", "vector", "block",
            F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
        found = materialize(meetings.groupBy("label", "one", "other").applyInArrow(
            _compare(centres, min_cosine), "id bigint, n bigint, to bigint"), "links")
        labels = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
        counts = found.groupBy("id").agg(F.sum("n").alias("n"))
        members = (members.join(counts, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left")
                   .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")))
    else:
        members = members.select("vec_id", F.col("copies").alias("n_links"), F.col("id").alias("component_id"))
    members = members.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (rows.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
