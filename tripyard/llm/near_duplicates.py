"""Near-duplicate documents by MinHash bands, parity sketches and an exact check.

1. Every document becomes its set of word shingles.  Documents with equal sets
   form a class, and only one of each class goes on, so a text that was copied
   a million times costs no more than one that was copied once.
2. Each class keeps MinHash values in bands and an odd sketch: samples of the
   set folded into a bitmap of parities.  Classes that agree in a whole band
   are compared by the population count of their sketches' XOR, which rules out
   pairs that are clearly less alike than asked for.  No text is sent for this.
3. Classes that remain linked, directly or in a chain, form a neighbourhood.
   Only their texts are sent, and pairs that may reach the threshold are compared
   on their full sets.  Classes already known to hang together are not compared
   again, so a group of n near copies yields fewer than n links, not n * n.
   Large neighbourhoods are dealt out as pairs of blocks with bounded contents.
4. The links, contracted to connected components, go back to all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.tables import add_columns, possibly_in, stored
from tripyard.llm.textarrays import mix, shingle_sets, slices, word_hashes

# Most MinHash values per document, and the share of pairs exactly at the threshold
# that may agree in no band.
MOST_VALUES, MISSED = 128, 1e-4
# Samples and bits of a parity sketch.
SAMPLE_BITS, SKETCH_BITS = 10, 2048
SAMPLES = 1 << SAMPLE_BITS
# Standard deviations by which an estimate may fall short before a pair is ruled out.
SLACK = 5.0
# Most sketches, texts and shingles, on average, of one group on either side of a comparison task.
SKETCH_BLOCK, TEXT_BLOCK, SHINGLE_BLOCK = 4000, 1000, 2_000_000


def band_plan(percent: int) -> tuple[int, int]:
    """How many bands of how many MinHash values find pairs that share ``percent`` %.

    Longer bands bring fewer unlike pairs together but more of them are needed;
    this takes the longest ones that ``MOST_VALUES`` allows.
    """
    plans = []
    for values in range(1, 9):
        agree = min(percent / 100, 0.99) ** values
        plans.append((math.ceil(math.log(MISSED) / math.log1p(-agree)), values))
    return max((plan for plan in plans if plan[0] * plan[1] <= MOST_VALUES), key=lambda plan: plan[1], default=plans[0])


def text_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle sets of consecutive rows: hashes and each row's first one."""
    for _, _, data, offsets in slices(texts):
        yield shingle_sets(*word_hashes(data, offsets), width)


def band_keys(hashes: np.ndarray, first: np.ndarray, bands: int, values: int) -> np.ndarray:
    """Rows by bands: one number for each band of MinHash values.  Needs non-empty rows."""
    keys = np.zeros((len(first) - 1, bands), np.uint64)
    for k, factor in enumerate(mix(np.arange(101, 101 + bands * values, dtype=np.uint64)) | np.uint64(1)):
        least = np.minimum.reduceat(hashes * factor, first[:-1])
        band = k // values
        keys[:, band] = mix(keys[:, band] + least + np.uint64(band))
    return keys


def parity_sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each row's samples folded into a bitmap of parities, as 64-bit words.

    The range of hashes is cut into equal parts and the smallest hash of each
    part is a sample; each sample flips one bit.
    """
    rows, words = len(first) - 1, SKETCH_BITS // 64
    owner = np.repeat(np.arange(rows), np.diff(first))
    part = hashes >> np.uint64(64 - SAMPLE_BITS)
    new = np.ones(len(hashes), bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    bit = mix(hashes[new]) % np.uint64(SKETCH_BITS)
    sketches = np.zeros(rows * words, np.uint64)
    word = owner[new] * words + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(sketches, word, np.uint64(1) << (bit & np.uint64(63)))
    return sketches.reshape(rows, words)


def _signatures(width: int, bands: int, values: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, prints, more, keys, sketches = [], [], [], [], []
        for hashes, first in text_sets(texts, width):
            n = np.diff(first)
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
            second = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
            sizes.append(n)
            prints.append(total[first[1:]] - total[first[:-1]])
            more.append(second[first[1:]] - second[first[:-1]])
            found = np.zeros((len(n), bands), np.uint64)
            if (n > 0).any():
                found[n > 0] = band_keys(hashes, np.append(first[:-1][n > 0], len(hashes)), bands, values)
            keys.append(found.ravel())
            sketches.append(parity_sketches(hashes, first).ravel())
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        rows = np.arange(len(texts) + 1, dtype=np.int32)
        bitmaps = [None, pa.py_buffer(rows * (SKETCH_BITS // 8)), pa.py_buffer(join(sketches))]
        return [
            pa.array(join(sizes).astype(np.int64)),
            pa.array(join(prints).view(np.int64)),
            pa.array(join(more).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(rows * bands), pa.array(join(keys).view(np.int64))),
            pa.Array.from_buffers(pa.binary(), len(texts), bitmaps),
        ]

    return compute


def _can_link(xor: np.ndarray, sizes: np.ndarray, size: int, similarity: float) -> np.ndarray:
    """Which sets may reach the similarity with a set of ``size``, by their XOR bit counts."""
    union = (sizes + size) / (1 + similarity)
    seen = lambda n: SAMPLES * -np.expm1(-n / SAMPLES)
    shared = similarity * seen(union)
    odd = np.minimum(xor, SKETCH_BITS / 2 - 1)
    differ = -SKETCH_BITS / 2 * np.log1p(-2 * odd / SKETCH_BITS)
    estimate = (seen(sizes) + seen(size) - differ) / 2
    spread = np.sqrt(shared * (1 - similarity) + seen(size) ** 2 / (4 * SAMPLES) + 16)
    # A shingle that only one of the sets has changes at most one sample of each, so two bits.
    most = 2 * (1 - similarity) * union + 1e-6
    return (
        (np.minimum(sizes, size) >= similarity * np.maximum(sizes, size) - 1e-9)
        & (xor <= most)
        & (estimate >= shared - SLACK * spread)
    )


def likely_links(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by a chain of pairs whose sketches allow the similarity.

    All sets are compared with the first one, and those unlike it with all others.
    """
    label, links = np.arange(len(sizes)), []
    for i in range(len(sizes)):
        if i and label[i] == label[0]:
            continue
        xor = np.bitwise_count(sketches ^ sketches[i]).sum(1, dtype=np.int64)
        near = np.flatnonzero(_can_link(xor, sizes, sizes[i], percent / 100) & (label != label[i]))
        if i:
            near = near[np.unique(label[near], return_index=True)[1]]
        if len(near):
            links += [(i, int(j)) for j in near]
            label[np.isin(label, label[near])] = label[i]
    return links


def linked_pairs(sets: list[np.ndarray], sketches: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by a chain of similar pairs.

    Pairs are compared between different sides only, unless there is one side.
    A returned pair always meets ``100 * shared >= percent * united`` on full sets.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    label, links, two = np.arange(n), [], len(np.unique(side)) > 1
    for i in range(1, n):
        xor = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(1, dtype=np.int64)
        may = _can_link(xor, sizes[:i], sizes[i], percent / 100)
        if two:
            may &= side[:i] != side[i]
        near = np.flatnonzero(may)
        near = near[np.argsort(xor[near], kind="stable")]
        while len(near := near[label[near] != label[i]]):
            some, near = near[:32], near[32:]
            other = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
            cuts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
            shared = np.add.reduceat((sets[i][at] == other).astype(np.int64), cuts)
            for j in some[100 * shared >= percent * (sizes[some] + sizes[i] - shared)]:
                if label[j] != label[i]:
                    links.append((i, int(j)))
                    label[label == label[j]] = label[i]
    return links


def _link_table(ids: pa.ChunkedArray, links: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    ids = ids.to_numpy()
    return pa.table({"a": pa.array(ids[a]), "b": pa.array(ids[b])})


def _compare_sketches(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64)
        links = likely_links(table.column("n_shingles").to_numpy(), sketches.reshape(table.num_rows, -1), percent)
        return _link_table(table.column("class"), links)

    return compare


def _compare_texts(width: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets, sketches = [], []
        for chunk in table.column("text").chunks:
            for hashes, first in text_sets(chunk, width):
                sets += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
                sketches.append(parity_sketches(hashes, first))
        links = linked_pairs(sets, np.concatenate(sketches), table.column("side").to_numpy(), percent)
        return _link_table(table.column("class"), links)

    return compare


def _with_blocks(members: DataFrame, most: int) -> DataFrame:
    """Give each member of a group one of the group's blocks, which hold about ``most`` members or fewer."""
    parts = F.greatest(F.count("*") / most, F.sum("n_shingles") / SHINGLE_BLOCK)
    blocks = members.groupBy("group").agg(F.ceil(parts).cast("int").alias("blocks"))
    return members.join(blocks, "group").withColumn("side", F.pmod(F.xxhash64("class"), "blocks").cast("int"))


def _block_pairs(members: DataFrame) -> GroupedData:
    """Bring every two blocks of a group together, and each block with itself, so that a large group has many tasks."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = members.withColumn("other", other).withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    key = ["group", "low", "high"]
    return paired.drop("blocks", "other").repartition(*key).groupBy(*key)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` % of their union, in chains.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest document number it can reach) and ``kept``
    (true for the document that carries that number).  Words are separated by
    white space and compared with A-Z in lower case.  A text of fewer words than
    ``width`` is one shingle.  Null, empty and blank texts have no shingles and
    link with nothing.  Rows that repeat a document number are one document.
    Rows without a number join the component of an equal text; if no equal text
    has a number, ``component_id`` is null and the row is kept.

    Linked pairs always meet the threshold.  Of the pairs that meet it exactly, one
    in 10,000 agrees in no band and is linked only if a chain of others joins it;
    for more similar pairs the share falls quickly.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    fields = "n_shingles long, print1 long, print2 long, bands array<long>, sketch binary"
    signed = stored(add_columns(texts, "text", fields, _signatures(width, *band_plan(percent))).drop("text"), "signatures")
    key = ["print1", "print2", "n_shingles"]
    one = [F.min("id").alias("class"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")]
    classes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(*key).agg(*one), "classes")

    buckets = classes.select("class", F.posexplode("bands").alias("band", "value"))
    first = buckets.groupBy("band", "value").agg(F.min("class").alias("group"), F.count("*").alias("n")).where("n > 1")
    # Classes that share a band meet in the group of the band's smallest class, once for all bands.
    stars = stored(buckets.join(first, ["band", "value"]).select("group", "class").distinct(), "stars")
    sketched = possibly_in(classes.select("class", "n_shingles", "sketch"), "class", stars.select("class")).join(stars, "class")
    likely = _block_pairs(_with_blocks(sketched, SKETCH_BLOCK)).applyInArrow(_compare_sketches(percent), "a long, b long")

    near = components(likely).select(F.col("node").alias("class"), F.col("component").alias("group"))
    members = _with_blocks(near.join(classes.select("class", "n_shingles"), "class"), TEXT_BLOCK).drop("n_shingles")
    sent = possibly_in(texts, "id", near.select("class")).withColumnRenamed("id", "class").join(members, "class")
    links = _block_pairs(sent.dropDuplicates(["class"])).applyInArrow(_compare_texts(width, percent), "a long, b long")
    joined = components(links).withColumnRenamed("node", "class")

    found = classes.drop("bands", "sketch").join(joined, "class", "left").select(*key, F.coalesce("component", "class").alias("found"))
    component = F.coalesce("found", "id")
    return (
        signed.drop("bands", "sketch").join(found, key, "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )
