"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct 5-word shingles. Two small collections
of MinHash bands are computed per document; every band of the first combined
with every band of the second keys one table. ``bands`` squared tables thus
cost only twice ``bands`` band hashes. Documents that meet in a table are
compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.components import connected_components
from ordersieve.llm.hashing import LOWER, NOT_SPACE, byte_texts, mix, span_hashes, window_hashes, word_hashes
from ordersieve.llm.workers import leaves_no_memory
from ordersieve.session import materialize

SHINGLE_WORDS = 5


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, an empty one has none."""
    words = word_hashes((text or b"").translate(LOWER), NOT_SPACE)
    if 0 < len(words) < SHINGLE_WORDS:
        return span_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def _sketches(bands: int, rows: int):
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    band_of = np.arange(0, 2 * bands * rows, rows)

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                found = shingles(text)
                sizes.append(len(found))
                # Sets that are equal share a key; an empty set is never shared.
                keys.append(hashlib.md5(found.tobytes() if len(found) else b"%d" % (doc_id or 0)).digest())
                if len(found):
                    least = np.array([((found ^ s) * (s | np.uint64(1))).min() for s in seeds])
                    sketches.append(np.add.reduceat(mix(least ^ seeds), band_of).view(np.int64))
                else:
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "sketch"])
    return run


@leaves_no_memory
def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(t).view(np.int64) for t in byte_texts(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    other = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "b").join(other, "a")
            .withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared")))
            .select("a", "b"))


def _left_apart(tables: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, component) of members whose table still holds several components."""
    named = (tables.join(labels.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    apart = named.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return named.join(apart.select("key"), "key", "left_semi").select("id", "component").distinct()


def _pairs_by_prefix(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of members in different components that can be similar enough.

    With shingles ordered by rarity, similar sets share one among the first
    few. What can still follow the first shared one bounds the overlap, which
    parts most copies that each hold many edits of their own. Copies of one
    text just below the threshold can still all be paired.
    """
    held = materialize(sets.join(members, "id").select("id", "component", F.size("shingles").alias("size"),
                                                       F.explode("shingles").alias("shingle")), "shingles")
    counts = materialize(held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle-counts")
    ranked = held.join(counts, "shingle", "left").groupBy("id", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("ranked"))
    prefix = ranked.select("id", "component", "size", F.posexplode(
        F.expr(f"slice(ranked, 1, size - CAST(ceil({percent} * size / 100) AS INT) + 1)")).alias("at", "entry"))
    prefix = materialize(prefix.where("entry.n > 1").select(
        F.col("entry.shingle").alias("shingle"), "id", "component", "size", (F.col("size") - F.col("at")).alias("rest")),
        "prefixes")
    most = "least(x.rest, y.rest)"
    return (prefix.alias("x").join(prefix.alias("y"), "shingle")
            .where(f"x.id < y.id AND x.component <> y.component "
                   f"AND 100 * {most} >= {percent} * (x.size + y.size - {most})")
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, *, percent: int = 85, bands: int = 9, rows: int = 3) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; component_id is the smallest doc_id reachable by links.
    Pairs at the threshold meet in a table with probability above 0.9995 for
    the default bands.

    Equal sets are one class, compared once. In each table all members are
    compared with the first one, never with each other. Members of tables that
    this leaves in several components are then joined on their rarest
    shingles, which misses no pair of them. Only doc_id and text are read. A null or
    empty text, or one without words, has no shingles and is linked with
    nothing; rows with a null doc_id are left out, and repeated rows give
    repeated results.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = materialize(docs.mapInArrow(
        _sketches(bands, rows), "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>"), "sketches")
    classes = materialize(signed.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")), "classes")

    left, right = F.slice("sketch", 1, bands), F.slice("sketch", bands + 1, bands)
    keys = F.flatten(F.transform(left, lambda x: F.transform(right, lambda y: F.xxhash64(x, y))))
    tables = classes.where("size > 0").select("id", "size", F.explode(F.array_distinct(keys)).alias("key"))
    # Members alone in their table meet nobody.
    shared = materialize(tables.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("leader"))
                         .where("n > 1").select("key", "leader"), "leaders")
    tables = materialize(tables.join(shared, "key"), "tables")
    members = tables.select("id").distinct()
    texts = docs.join(classes.join(members, "id", "left_semi").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = materialize(texts.mapInArrow(_full_sets, "id bigint, shingles array<bigint>").dropDuplicates(["id"]), "sets")

    small = classes.select(F.col("id").alias("leader"), F.col("size").alias("leader_size"))
    pairs = (tables.where("id <> leader").select("id", "size", "leader").distinct().join(small, "leader")
             .where(100 * F.least("size", "leader_size") >= percent * F.greatest("size", "leader_size"))
             .select(F.col("leader").alias("a"), F.col("id").alias("b")))
    links = materialize(_confirmed(pairs, sets, percent), "links")
    labels = connected_components(links)
    apart = materialize(_left_apart(tables.select("key", "id"), labels), "members")
    more = materialize(_confirmed(_pairs_by_prefix(apart, sets, percent), sets, percent), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    named = materialize(classes.select("set_key", F.col("id").alias("node")).join(labels, "node", "left")
                        .select("set_key", F.coalesce("component", "node").alias("component_id")), "components")
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
