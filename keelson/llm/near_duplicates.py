"""Near-duplicate detection with min-max hashing.

A document is the set of its distinct five-word shingles. Each random linear
map of the shingle hashes gives two signature values, the smallest and the
largest, so half as many maps are evaluated. Values are joined into bands;
documents that agree in a band are candidates. With the default 18 minimum and
18 maximum bands of 5 values, a pair at the threshold of 0.75 is missed with a
probability of (1 - 0.75 ** 5) ** 36, about 6 in 100,000.

Candidates are confirmed on their full sets. Documents with equal sets are one
class and never compared. Within a band's bucket, members are first compared
with two of them only. Once these links have formed components, what is left to
compare are members of different components that share one of their rarest
shingles, as every pair above the threshold does. So neither a large group of
copies nor a passage that many documents quote leads to all pairs of a group,
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import session
from keelson.llm import tables
from keelson.llm.bpe import Cache
from keelson.llm.components import components

SHINGLE = 5
PERCENT = 75
ROWS, BANDS = 5, 18  # bands of minimum values, and as many of maximum values
PARITY_WORDS = 16  # 64-bit words of a set's parity bits

_WORDS = Cache(lambda word: xxhash.xxh64_intdigest(word), 400_000)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of fewer words, one
    hash of all; without words none. A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    runs = np.full(n, width, np.uint64)
    for k in range(width):
        runs = _mixed(runs + hashed[k:k + n])
    return np.unique(runs)


def signature_bands(hashes: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per band: minimum bands first, then maximum bands."""
    low = np.full(len(factors), 2**64 - 1, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for at in range(0, len(hashes), 2048):
        mapped = hashes[at:at + 2048, None] * factors + offsets
        np.minimum(low, mapped.min(0), out=low)
        np.maximum(high, mapped.max(0), out=high)
    values = np.concatenate([low, high]).reshape(2 * BANDS, ROWS)
    band = np.arange(2 * BANDS, dtype=np.uint64)
    for k in range(ROWS):
        band = _mixed(band + values[:, k])
    return band.view(np.int64)


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls on each bit. Two sets differ in at
    least as many hashes as they do in bits."""
    size = 64 * PARITY_WORDS
    counts = np.bincount((hashes % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits(counts & 1).view(np.int64)


def _maps() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    n = BANDS * ROWS
    return (rng.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 2**63, n, np.uint64))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, set_id`` (128-bit digest of the shingle set, null if
    empty), ``n_shingles, bands`` per row of ``docs``."""
    session.ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, offsets = _maps()
        for batch in batches:
            ids, sizes, bands = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py() or b"")
                sizes.append(len(hashes))
                ids.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                bands.append(signature_bands(hashes, factors, offsets) if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc_key"), pa.array(ids, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "doc_key", "set_id", "n_shingles", "bands"])

    return _texts(docs).mapInArrow(
        sign, "doc_id long, doc_key long, set_id binary, n_shingles long, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       tables.row_key().alias("doc_key"), F.col("text").cast("binary").alias("text"))


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, hashes, parity``: the full sets of the documents that ``nodes``
    names by ``node`` (a ``doc_id``) and ``doc_key``, with their parity bits."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [shingles(text.as_py() or b"") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([hashes.view(np.int64) for hashes in found], pa.list_(pa.int64())),
                     pa.array([parity_bits(hashes) for hashes in found], pa.list_(pa.int64()))],
                    ["node", "hashes", "parity"])

    named = nodes.select(F.col("node").alias("doc_id"), "doc_key").distinct()
    return (_texts(docs).join(named, ["doc_id", "doc_key"], "left_semi")
            .mapInArrow(sets, "node long, hashes array<long>, parity array<long>").dropDuplicates(["node"]))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose sets have a Jaccard similarity of at least
    ``PERCENT`` / 100."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("hashes").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= PERCENT * union).select("a", "b"))


def _similar_size(a: str, b: str):
    """Sets of too different sizes cannot reach the threshold."""
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def find_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included. Texts without words have no links. Rows without a ``doc_id``
    cannot be named and have no links either; rows that share one count as
    linked. No rows give no rows.
    """
    signed = tables.materialise(signatures(docs), "signatures")
    classes = (signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
               .agg(F.min(F.struct("doc_id", "doc_key")).alias("first")))
    classes = tables.materialise(
        classes.select("set_id", F.col("first.doc_id").alias("node"), "first.doc_key"), "classes")
    buckets = (signed.select("doc_id", "doc_key", "n_shingles", "bands")
               .join(classes.select(F.col("node").alias("doc_id"), "doc_key"),
                     ["doc_id", "doc_key"], "left_semi").dropDuplicates(["doc_id", "doc_key"])
               .select(F.col("doc_id").alias("node"), "doc_key", F.col("n_shingles").alias("n"),
                       F.explode("bands").alias("bucket")))
    shared = (buckets.groupBy("bucket")
              .agg(F.count("*").alias("members"), F.min(F.struct("node", "n")).alias("low"),
                   F.max(F.struct("node", "n")).alias("high")).where("members > 1"))
    members = tables.materialise(buckets.join(shared, "bucket"), "buckets")
    if members.isEmpty():
        labels = classes.select("node", F.col("node").alias("component"))
    else:
        labels = _link(docs, members)
    named = classes.join(labels, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"))
    return signed.join(named, "set_id", "left").select(
        "doc_id", "doc_key", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def _link(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Components of the nodes in ``members`` (one row per node and bucket)."""
    sets = tables.materialise(shingle_sets(docs, members), "shingle-sets")
    star = lambda hub: members.select(F.least("node", f"{hub}.node").alias("a"),
                                      F.greatest("node", f"{hub}.node").alias("b"),
                                      "n", F.col(f"{hub}.n").alias("hub_n"))
    stars = tables.materialise(
        star("low").union(star("high")).where("a <> b").where(_similar_size("n", "hub_n"))
        .select("a", "b").distinct(), "star-pairs")
    links = tables.materialise(confirmed(stars, sets), "star-links")
    labels = components(links)
    # Members of buckets that are not all connected yet may still have links.
    labelled = (members.where("members > 2").select("bucket", "node")
                .join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    parts = labelled.groupBy("bucket").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("low <> high")
    still = labelled.join(parts, "bucket", "left_semi").select("node", "component").distinct()
    across = _across(tables.materialise(_rarest(still, sets), "rare-shingles"))
    more = tables.materialise(
        confirmed(across.join(stars, ["a", "b"], "left_anti"), sets), "cross-links")
    return labels if more.isEmpty() else components(links.union(more))


def _rarest(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``shingle, place, node, n, component, parity``: of each node's set of n
    shingles, those of the rarest quarter that other ``nodes`` have too, with
    their place in the order from rare to frequent.

    Sets above the threshold differ in less than a quarter of the larger one,
    so they share one of these. Documents that have only a common passage in
    common do not: their own words are the rarer ones.
    """
    shingles_ = (nodes.join(sets, "node")
                 .select("node", "component", F.size("hashes").alias("n"),
                         F.explode("hashes").alias("shingle")))
    often = shingles_.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    of_node = Window.partitionBy("node")
    own = F.col("n") - F.count("*").over(of_node)  # found nowhere else: the rarest
    quarter = F.floor(F.col("n") * (100 - PERCENT) / 100) + 1
    return (shingles_.join(often, "shingle")
            .withColumn("own", own)
            .withColumn("place", F.col("own") + F.row_number().over(of_node.orderBy("found", "shingle")))
            .where(F.col("place") <= quarter)
            .select("shingle", "place", "node", "n", "component")
            .join(sets.select("node", "parity"), "node"))


def _across(rows: DataFrame) -> DataFrame:
    """Pairs (``a, b``) of nodes in different components that share a shingle.
    Only nodes outside the shingle's largest component look for partners.

    Sets of given sizes reach the threshold with ``common`` shingles in common.
    The rarest of these has at least as many behind it in both sets, and the
    parity bits differ in no more places than the sets may. Most documents that
    are alike but below the threshold fail one of the two.
    """
    largest = (rows.groupBy("shingle", "component").agg(F.count("*").alias("size"))
               .groupBy("shingle").agg(F.count("*").alias("parts"),
                                       F.max(F.struct("size", "component")).alias("top"))
               .where("parts > 1").select("shingle", F.col("top.component").alias("largest")))
    mixed = rows.join(largest, "shingle")
    few = mixed.where("component <> largest").select(
        "shingle", F.col("node").alias("x"), F.col("n").alias("xn"), F.col("component").alias("xc"),
        F.col("place").alias("x_place"), F.col("parity").alias("x_parity"))
    total = F.col("n") + F.col("xn")
    common = F.ceil(PERCENT * total / (100 + PERCENT))
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("x_parity")[i]))
                    for i in range(PARITY_WORDS))
    return (mixed.join(few, "shingle").where("component <> xc").where(_similar_size("n", "xn"))
            .where(F.col("n") - F.col("place") + 1 >= common)
            .where(F.col("xn") - F.col("x_place") + 1 >= common)
            .where(differing <= total - 2 * common)
            .select(F.least("node", "x").alias("a"), F.greatest("node", "x").alias("b")).distinct())


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one document of each group
    of near-duplicates is kept, the one with the smallest ``doc_id``. Rows
    without a ``doc_id`` are kept."""
    return find_groups(docs).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged. Of
    repeated rows one stays."""
    stay = (find_groups(docs).where("doc_id = component_id OR doc_id IS NULL")
            .select(F.col("doc_id").alias("kept_id"), F.col("doc_key").alias("kept_key")).distinct())
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                        tables.row_key().alias("key"))
    return (keyed.join(stay, F.col("id").eqNullSafe(F.col("kept_id"))
                       & (F.col("key") == F.col("kept_key")), "left_semi")
            .dropDuplicates(["id", "key"]).select("doc.*"))
