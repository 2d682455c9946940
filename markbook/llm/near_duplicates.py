"""Near-duplicate documents: min-max hashing finds candidates, whole shingle sets confirm links."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.words import mix, slices, windows, words
from markbook.operators.components import connected_components
from markbook.sources.store import stage

BANDS, BAND_VALUES = 64, 8
#: A set with at most so many subsets that a like set can share gets a key for each; at 80 percent, sets of up to 14 shingles.
MOST_SUBSETS = 128
#: Shingles that are compared in one task at a time, for each of the two parts that meet there.
PART_SHINGLES = 2_000_000


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    percent: int = 80,
    bands: int = BANDS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """Group documents whose shingle sets are alike: ``100 * shared >= percent * united``.

    Returns one row per row of ``docs``: its id, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id that links reach, its own included) and
    ``kept`` (the id equals ``component_id``). Words compare A-Z as a-z. A text
    of fewer than ``shingle_words`` words is one shingle; a null text or one
    without words has an empty set and links to nothing. Rows with equal ids and
    texts agree in every column. A null id is passed over when the smallest id is
    chosen; if no id is left, ``component_id`` is null and ``kept`` is true. Other
    columns of ``docs`` are not read.

    1. One pass over the texts writes each set's size, its 128-bit digest and its signature bands.
       A permutation gives two values, the smallest and the largest hash under
       it. Two large sets with a likeness of 0.8 share no band in one of 100,000 cases. Small sets miss each other more
       often, so they also get a key for each subset that a like set can share with them, and none is missed.
    2. Equal sets become one class, so copies are reduced before anything is shuffled by content.
    3. Classes sharing a band are linked to the smallest class there, never to each other, and the connected
       components of these links hold every pair that shares a band.
    4. Inside such a component, sets that share one of their rarest shingles are compared in full. A component too large for
       one task is cut into parts that meet in pairs. A set that was reached is not compared again, so a large
       group of near copies costs about as much as it has rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    profile = partial(_profiles, width=shingle_words, bands=bands, band_values=band_values, percent=percent)
    rows = stage(
        source.mapInArrow(profile, f"id {source.schema['id'].dataType.simpleString()}, n long, class binary, bands array<long>"),
        "signatures",
    )
    # The bands of equal sets are equal, so any copy's will do.
    classes = rows.where("n > 0").groupBy("class").agg(F.first("bands").alias("bands"), F.first("n").alias("n"))
    members = classes.select("class", F.posexplode("bands").alias("band", "value")).withColumn("band", F.least("band", F.lit(bands)))
    lowest = members.groupBy("band", "value").agg(F.min("class").alias("low"), F.count(F.lit(1)).alias("size"))
    near = members.join(lowest.where("size > 1"), ["band", "value"]).select(F.col("class").alias("a"), F.col("low").alias("b"))
    groups = connected_components(near)

    links = _confirmed(source, rows, groups, shingle_words, percent)
    joined = connected_components(links).withColumnRenamed("node", "class")
    # One id for each class, then for each component; classes without links are their own component.
    smallest = rows.where("n > 0").groupBy("class").agg(F.min("id").alias("low"))
    rooted = smallest.join(joined, "class")
    united = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("class", "component_id")
    reached = smallest.join(united, "class", "left").select("class", F.coalesce("component_id", "low").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        rows.select("id", "n", "class")
        .join(reached, "class", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def _confirmed(source: DataFrame, rows: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes that join exactly the classes that true links join."""
    one_each = rows.where("n > 0").groupBy("class").agg(F.min(F.struct("id", "n")).alias("row"))
    sized = one_each.join(groups.withColumnRenamed("node", "class"), "class").select("class", "root", "row.id", "row.n")
    parts = sized.groupBy("root").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("parts"))
    placed = sized.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    # A repeated id may stand for several texts; the digest computed again in the task picks the right one.
    texts = source.join(placed, source["id"].eqNullSafe(placed["id"])).select("class", "root", "part", "parts", "text")
    pairs = texts.select("class", "root", "part", "text", other).select(
        "root", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "class", "text"
    )

    def links(group: pa.Table) -> pa.Table:
        return _links(group, width, percent)

    return pairs.groupBy("root", "x", "y").applyInArrow(links, "a binary, b binary")


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    found = words(texts, fold_case=True)
    sets = []
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        hashes = found.hashes[begin:end]
        sets.append(np.unique(windows(hashes, min(width, len(hashes)) or 1) + np.uint64(min(width, len(hashes)))))
    return sets


def _digest(shingles: np.ndarray) -> bytes:
    with np.errstate(over="ignore"):
        return mix(shingles).sum(dtype=np.uint64).tobytes() + mix(~shingles).sum(dtype=np.uint64).tobytes()


@lru_cache(maxsize=256)
def _left_out(size: int, percent: int) -> list[np.ndarray]:
    """Which shingles of a small set to leave out for every subset that a like set can share; none for a large set."""
    most = size - -(-percent * size // 100)
    subsets = 0
    for k in range(most + 1):  # stops early, as the later numbers of a large set are huge
        subsets += comb(size, k)
        if subsets > MOST_SUBSETS or not size:
            return []
    return [np.array(list(combinations(range(size), k)), np.int64).reshape(comb(size, k), k) for k in range(most + 1)]


def _subset_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    hashed = mix(~shingles)
    total = hashed.sum(dtype=np.uint64)
    keys = [mix(total - hashed[out].sum(axis=1, dtype=np.uint64)) for out in _left_out(len(shingles), percent)]
    return np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], width: int, bands: int, band_values: int, percent: int) -> Iterator[pa.RecordBatch]:
    draw = np.random.Generator(np.random.PCG64(5))
    factors = draw.integers(0, 1 << 63, bands * band_values // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    weights = draw.integers(0, 1 << 63, band_values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in slices(batches, "text"):
        sets = _sets(batch.column("text"), width)
        signatures = np.zeros((len(sets), len(factors), 2), np.uint64)
        for row, shingles in enumerate(sets):
            for begin in range(0, len(shingles), 2048):
                hashed = shingles[None, begin : begin + 2048] * factors[:, None]
                low, high = hashed.min(axis=1), hashed.max(axis=1)
                if begin:
                    low, high = np.minimum(low, signatures[row, :, 0]), np.maximum(high, signatures[row, :, 1])
                signatures[row, :, 0], signatures[row, :, 1] = low, high
        keys = mix((mix(signatures.reshape(len(sets), bands, band_values)) * weights).sum(axis=2, dtype=np.uint64)).view(np.int64)
        lists = [np.concatenate([own, _subset_keys(x, percent)]) for own, x in zip(keys, sets, strict=True)]
        offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([_digest(x) for x in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists))),
            ],
            names=["id", "n", "class", "bands"],
        )


def _links(group: pa.Table, width: int, percent: int) -> pa.Table:
    """A spanning tree of each linked group among the sets given, by a search over the sets not yet reached.

    A set is compared only with those that share one of its rarest shingles, so texts with common passages cost no more than others.
    """
    group = group.combine_chunks()
    sets: dict[bytes, np.ndarray] = {}
    wanted = group.column("class").to_pylist()
    batches = group.select(["class", "text"]).to_batches()
    known = set(wanted)
    for batch in slices(iter(batches), "text"):
        for shingles in _sets(batch.column("text"), width):
            if (digest := _digest(shingles)) in known:
                sets[digest] = shingles
    names = sorted(sets)
    sizes = np.array([len(sets[name]) for name in names])
    _, codes = np.unique(np.concatenate([sets[name] for name in names]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # Two like sets share one of their rarest shingles, of as many as the one may lack of the other and one more.
    owners = np.repeat(np.arange(len(names)), sizes)
    order = np.lexsort((codes, np.bincount(codes)[codes], owners))
    needed = sizes + (-percent * sizes) // 100 + 1
    rare = order[np.arange(len(codes)) - starts[owners] < needed[owners]]
    rare_codes, rare_starts = codes[rare], np.concatenate([[0], np.cumsum(needed)])
    listed = rare[np.argsort(rare_codes, kind="stable")]  # the rare shingles again, equal ones together
    held, who = codes[listed], owners[listed]

    marked = np.zeros(len(codes) + 1, dtype=bool)
    left = np.ones(len(names), dtype=bool)  # sets not reached yet
    open_sets = len(names)
    ends: list[tuple[bytes, bytes]] = []
    for first in range(len(names)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            own_rare = rare_codes[rare_starts[at] : rare_starts[at + 1]]
            near = np.unique(who[_ranges(np.searchsorted(held, own_rare), np.searchsorted(held, own_rare, side="right"))])
            near = near[left[near]]
            if not len(near):
                continue
            marked[codes[starts[at] : starts[at + 1]]] = True
            shared = np.add.reduceat(marked[codes[_ranges(starts[near], starts[near + 1])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            marked[codes[starts[at] : starts[at + 1]]] = False
            reached = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            left[reached] = False
            queue += reached.tolist()
            ends += [(names[at], names[x]) for x in reached]
            if 2 * np.count_nonzero(left) < open_sets:  # forget the sets that were reached, so that large groups are not looked through again and again
                open_sets = np.count_nonzero(left)
                held, who = held[left[who]], who[left[who]]
    return pa.table({"a": pa.array([x for x, _ in ends], pa.binary()), "b": pa.array([x for _, x in ends], pa.binary())})


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    lengths = ends - begins
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
