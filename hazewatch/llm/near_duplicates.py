"""Finds groups of near-duplicate documents by the overlap of their word shingles.

Every document gets a signature: for each of many hash functions, the smallest hash of its
shingles. Documents are posted under coordinate and value; documents similar enough agree in at least
t coordinates, but for one borderline pair in ten million. So each document may leave out its t - 1
most common postings and still meets every partner, and postings of one document are
skipped. What many pages share, such as a template, is thus left out as long as they differ
otherwise. Within a posting list, collisions over the whole signature are counted. Enough collisions make a
candidate group, inside which the full shingle sets are compared. Long lists and large groups are
cut into blocks, and pairs of blocks are compared in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch import session
from hazewatch.llm.text import Words, mixed, rolling, utf8
from hazewatch.operators.components import connected_components

COORDINATES = 96
_SEEDS = np.random.default_rng(5).integers(1, 2**63, COORDINATES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PART_ROWS = 400
# Signatures are so much smaller than texts that a task can hold more of them.
_SIGNATURE_BLOCKS = 8


def least_collisions(percent: int) -> int:
    """In how many coordinates documents of that similarity agree but for one pair in ten million."""
    chance, missed = percent / 100, 0.0
    for count in range(COORDINATES):
        missed += math.comb(COORDINATES, count) * chance**count * (1 - chance) ** (COORDINATES - count)
        if missed > 1e-7:
            return count
    return COORDINATES


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in ascending order, and where each text's begin.

    A-Z are lower-cased; a text with fewer than `size` words has one shingle, all its words.
    """
    data, bounds = utf8(texts)
    words = Words(data, bounds)
    hashes = words.hashes(LOWER[data])
    runs = rolling(hashes, size)
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= size:
            sets.append(np.unique(runs[first : last - size + 1]))
        elif last > first:
            sets.append(rolling(hashes[first:last], last - first)[:1] ^ np.uint64(last - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _PART_ROWS):
                some = batch.slice(low, _PART_ROWS)
                hashes, bounds = shingle_sets(some.column(1), size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                heads = bounds[:-1][full]
                least = np.zeros((some.num_rows, COORDINATES), dtype=np.uint32)
                content = np.zeros((2, some.num_rows), dtype=np.uint64)
                if len(full):
                    for k, seed in enumerate(_SEEDS):
                        # Both halves of a product order the shingles anew.
                        halves = (hashes * seed).view(np.uint32)
                        least[full, 2 * k] = np.minimum.reduceat(np.ascontiguousarray(halves[::2]), heads)
                        least[full, 2 * k + 1] = np.minimum.reduceat(np.ascontiguousarray(halves[1::2]), heads)
                    content[0, full] = np.add.reduceat(mixed(hashes ^ _SEEDS[0]), heads)
                    content[1, full] = np.add.reduceat(mixed(hashes ^ _SEEDS[1]), heads)
                small = np.ascontiguousarray(least.astype(np.uint8)).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        pa.array(counts),
                        *[pa.array(x.view(np.int64)) for x in content],
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(some.num_rows + 1, dtype=np.int32) * COORDINATES), pa.array(least.view(np.int32).ravel())
                        ),
                        pa.array([small[k * COORDINATES : (k + 1) * COORDINATES] for k in range(some.num_rows)], pa.binary()),
                    ],
                    ["id", "n_shingles", "content_a", "content_b", "least", "signature"],
                )

    return sign


def block_pairs(rows: DataFrame, key: str, members: Column, block: int, spread: Column) -> DataFrame:
    """Deals each key's rows into blocks of about `block` and repeats each row for every pair its block is in.

    Adds `task`, which is the same for all rows of one key and pair of blocks.
    """
    blocks = F.ceil(members / F.lit(block)).cast("int")
    dealt = rows.withColumn("blocks", blocks).withColumn("own", F.pmod(spread, F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("task", pair).drop("blocks", "own", "other")


def _roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each member's component."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(np.where(linked, roots[None, :], len(roots)).min(1), roots)
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _linked_ids(table: pa.Table, roots_of: Callable[[pa.Table], np.ndarray]) -> pa.Table:
    """Links each row to its component's first row, for each task of a group."""
    table = table.sort_by([("task", "ascending"), ("id", "ascending")])
    tasks = table.column("task").to_numpy()
    cuts = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1]))
    ids = table.column("id").to_numpy()
    left, right = [ids[:0]], [ids[:0]]
    for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(tasks)]):
        if high - low > 1:
            roots = roots_of(table.slice(low, high - low))
            joined = np.flatnonzero(roots != np.arange(len(roots)))
            left.append(ids[low + joined])
            right.append(ids[low + roots[joined]])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def _colliding(least: int) -> Callable[[pa.Table], np.ndarray]:
    def roots_of(rows: pa.Table) -> np.ndarray:
        """Components of signatures that agree in enough coordinates.

        A signature is compared only with those not in a component yet, so that a group of
        near copies, most of which agree with its first one, takes about one pass.
        """
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        roots, free = np.arange(len(signatures)), np.arange(1, len(signatures))
        waiting, first = [0], 0
        while len(free):
            if not waiting:
                first, free = int(free[0]), free[1:]
                waiting = [first]
            own = signatures[waiting.pop()]
            agree = np.count_nonzero(signatures[free] == own, axis=1) >= least
            if agree.any():
                roots[free[agree]] = first
                waiting += free[agree].tolist()
                free = free[~agree]
        return roots

    return roots_of


def _overlapping(size: int, percent: int) -> Callable[[pa.Table], np.ndarray]:
    def roots_of(rows: pa.Table) -> np.ndarray:
        """Components of full shingle sets that are similar enough; exact."""
        hashes, bounds = shingle_sets(rows.column("text"), size)
        counts = np.diff(bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        fresh = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        column = np.cumsum(fresh) - 1
        often = np.bincount(column)[column] > 1 if len(column) else fresh
        owner, column = owner[often], column[often]
        shared = np.zeros((len(counts), len(counts)), dtype=np.float32)
        low = 0
        while low < len(column):  # some thousand shingles at a time
            high = int(np.searchsorted(column, column[low] + 4096))
            _, place = np.unique(column[low:high], return_inverse=True)
            present = np.zeros((len(counts), int(place.max()) + 1), dtype=np.float32)
            present[owner[low:high], place] = 1
            shared += present @ present.T
            low = high
        union = counts[:, None] + counts[None, :] - shared
        return _roots((100 * shared >= percent * union) & (shared > 0))

    return roots_of


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 85, block: int = 1024
) -> DataFrame:
    """Groups documents whose sets of `shingle`-word runs overlap by `percent` per cent of their union.

    Returns one row per input row: `doc_id` (under its own name), `n_shingles` (distinct ones),
    `component_id` (the smallest id reachable over links) and `kept` (whether that is the row's own).
    Other columns are ignored. `percent` may be 80 or more.

    Null and empty texts have no shingles and link with nothing. Rows that repeat an id are grouped
    each by its own text. A null id links with nothing and is kept. Ids are whole numbers.
    An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("signatures are long enough for 80 per cent or more only")
    least = least_collisions(percent)
    spark = docs.sparkSession
    folder = session.work_dir(spark, "near_duplicates")
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    picked = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    picked.mapInArrow(
        _signatures(shingle), "id long, n_shingles long, content_a long, content_b long, least array<int>, signature binary"
    ).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # Equal sets are one class, which its smallest id stands for.
    content = ["n_shingles", "content_a", "content_b"]
    present = signed.where("n_shingles > 0 and id is not null")
    classes = present.groupBy(content).agg(F.min_by(F.struct("id", "least", "signature"), "id").alias("first")).select(*content, "first.*")
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    postings = classes.select("id", F.posexplode("least").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("*").alias("members")).where("members > 1")
    common = postings.join(shared.hint("merge"), ["coordinate", "value"]).select("id", F.struct("members", "coordinate", "value").alias("p"))
    # At most one posting per coordinate; the `least - 1` most common ones are left out.
    rare = common.groupBy("id").agg(F.sort_array(F.collect_list("p")).alias("p")).where(F.size("p") >= least)
    rare = rare.select("id", F.explode(F.slice("p", F.lit(1), F.size("p") - (least - 1))).alias("p"))
    rare.select("id", F.xxhash64("p.coordinate", "p.value").alias("key")).write.parquet(f"{folder}/postings")
    posted = spark.read.parquet(f"{folder}/postings")
    lists = posted.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = posted.join(lists.hint("merge"), "key").join(classes.select("id", "signature").hint("merge"), "id")
    met = block_pairs(met, "key", F.col("members"), _SIGNATURE_BLOCKS * block, F.xxhash64("id"))
    met = met.select("task", "id", "signature", F.pmod("task", F.lit(bins)).alias("bin"))
    collide = _colliding(least)
    candidates = met.groupBy("bin").applyInArrow(lambda table: _linked_ids(table, collide), "a long, b long")
    groups = connected_components(candidates, f"{folder}/candidates")

    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    grouped = groups.join(sizes, "component").withColumnRenamed("node", "id")
    dealt = block_pairs(grouped, "component", F.col("members"), block, F.xxhash64("id"))
    # The number of grouped documents has no bound, so they are never broadcast.
    compared = picked.join(dealt.select("id", "task").hint("merge"), "id").select("task", "id", "text", F.pmod("task", F.lit(bins)).alias("bin"))
    overlap = _overlapping(shingle, percent)
    links = compared.groupBy("bin").applyInArrow(lambda table: _linked_ids(table, overlap), "a long, b long")
    joined = connected_components(links, f"{folder}/links")

    found = classes.select(*content, "id").join(joined, F.col("id") == F.col("node"), "left")
    found = found.select(*content, F.coalesce("component", "id").alias("component"))
    labelled = signed.select("id", *content).join(found, content, "left")
    component = F.coalesce("component", "id")
    return labelled.select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
