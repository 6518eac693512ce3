"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's best matches.

Each of an anchor's positives asks for the best negatives in a window of scores
below its own.  The windows overlap, so they are not searched one by one: their
upper limits cut the scores into slots that do not overlap, each tile of rows
offers its best few for every slot, and a window is answered by its own slot
followed by the lower ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import stored
from tripyard.llm.vectors import is_finite, matrix
from tripyard.session import small

# Anchors and rows that meet in one task, at most about.
ANCHORS, ROWS = 1000, 4000
_NONE = np.iinfo(np.int64).min
_LOWEST = -(1 << 62)


def _scored(anchors: pa.Table, rows: pa.Table, allowed):
    """For some anchors at a time: their numbers, and all allowed rows as sorted keys, the highest score first.

    A key holds the score and the row, of which the smaller number comes first.
    """
    ids = rows.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")[::-1]
    ids, theirs = ids[order], matrix(rows.column("vector"))[order]
    labels = rows.column("label").to_numpy()[order]
    asked, mine = anchors.column("anchor_id").to_numpy(), matrix(anchors.column("vector"))
    own = anchors.column("label").to_numpy()
    for at in range(0, len(asked), 128):
        some = slice(at, at + 128)
        keys = (mine[some] @ theirs.T).astype(np.int64) * len(ids) + np.arange(len(ids))
        keys[~allowed(own[some, None] == labels, asked[some, None] == ids)] = _NONE
        keys.sort(axis=1)
        yield some, asked[some], ids, keys[:, ::-1]


def _table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i, n in enumerate(names)})


def _positives(most: int):
    """Each anchor's best rows of its own label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            for _, asked, ids, keys in _scored(anchors, rows, lambda same, itself: same & ~itself):
                row, at = np.nonzero(keys[:, :most] != _NONE)
                key = keys[row, at]
                found.append((asked[row], ids[key % len(ids)], key // len(ids)))
        return _table(found, ("anchor_id", "vec_id", "score"))

    return run


def _slotted(most: int):
    """Each anchor's best rows of other labels in every slot; ``limits`` are the slots' upper ends, descending."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            limits, least = matrix(anchors.column("limits")), anchors.column("least").to_numpy()
            for some, asked, ids, keys in _scored(anchors, rows, lambda same, itself: ~same):
                scores = np.where(keys == _NONE, _NONE, keys // len(ids))
                enough = (scores >= least[some, None]).sum(1)
                starts = [np.minimum((scores > limits[some, s : s + 1]).sum(1), enough) for s in range(limits.shape[1])]
                for slot, (start, end) in enumerate(zip(starts, [*starts[1:], enough])):
                    at = start[:, None] + np.arange(most)
                    row, col = np.nonzero(at < end[:, None])
                    key = keys[row, at[row, col]]
                    found.append((asked[row], np.full(len(row), slot), ids[key % len(ids)], key // len(ids)))
        return _table(found, ("anchor_id", "slot", "vec_id", "score"))

    return run


def _meet(anchors: DataFrame, rows: DataFrame, within: list[str], pick, schema: str) -> DataFrame:
    """Let each anchor meet all rows that equal it in ``within``, in tiles.

    Both frames say in ``groups`` and ``chunks`` into how many parts the anchors
    and the rows are dealt.
    """
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    part = lambda key, parts: F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    asked = anchors.withColumn("group", part("anchor_id", "groups")).withColumn("chunk", each("chunks")).drop("groups", "chunks")
    offered = rows.where("groups > 0").withColumn("chunk", part("vec_id", "chunks")).withColumn("group", each("groups")).drop("groups", "chunks")
    tile = [*within, "group", "chunk"]
    return asked.groupBy(*tile).cogroup(offered.groupBy(*tile)).applyInArrow(pick, schema)


def _best(found: DataFrame, within: list[str], most: int, rank: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn(rank, place).where(F.col(rank) <= most)


def hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a share of the positive's score.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; other columns are left
    out.  Components count as whole numbers, ``floor(scale * x)``, and a score is
    the inner product with the anchor; equal scores go by the smaller ``vec_id``.
    An anchor's positives are its first ``positives`` other rows of the same label.
    A negative scores ``low`` to ``high`` percent of the positive, both included, so
    a positive below 0 has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without a number or label, and
    vectors that are null, empty or not finite take no part.  Of rows with the same
    number only the one with the least label and vector does.  An empty table gives
    no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = table.where(is_finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    one = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", whole.alias("vector")).alias("row"), is_anchor.alias("asks"))
    one = one.groupBy("vec_id").agg(F.min("row").alias("row"), F.coalesce(F.max("asks"), F.lit(False)).alias("asks"))
    every = stored(one.select("vec_id", "row.label", "row.vector", "asks"), "negatives-rows")
    anchors = stored(every.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector"), "negatives-anchors")
    rows = every.drop("asks")

    tiles = lambda n, most: F.ceil(n / most).cast("int")
    sizes = stored(every.groupBy("label").agg(F.count_if("asks").alias("n_anchors"), F.count("*").alias("n_rows")), "negatives-sizes")
    per_label = small(sizes.select("label", tiles(F.col("n_anchors"), ANCHORS).alias("groups"), tiles(F.col("n_rows"), ROWS).alias("chunks")))
    matches = _meet(anchors.join(per_label, "label"), rows.join(per_label, "label"), ["label"], _positives(positives), "anchor_id long, vec_id long, score long")
    matches = _best(matches, ["anchor_id"], positives, "place")
    # Below 0 the window is empty: its upper end lies under its lower end.
    share = lambda percent: F.col("score") * percent / 100
    windows = matches.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(share(F.lit(low).cast("decimal(5,0)"))).cast("long").alias("from"), F.floor(share(F.lit(high).cast("decimal(5,0)"))).cast("long").alias("to"),
    )
    windows = stored(windows, "negatives-windows")

    limits = F.sort_array(F.collect_set("to"), asc=False)
    filled = F.slice(F.concat(limits, F.array_repeat(F.lit(_LOWEST).cast("long"), positives)), 1, positives)
    asking = windows.groupBy("anchor_id").agg(filled.alias("limits"), F.min("from").alias("least"))
    total = sizes.agg(F.coalesce(F.sum("n_anchors"), F.lit(0)), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    parts = {"groups": F.lit(-(-total[0] // ANCHORS)), "chunks": F.lit(-(-total[1] // ROWS))}
    slots = _meet(
        anchors.join(asking, "anchor_id").withColumns(parts), rows.withColumns(parts), [], _slotted(negatives),
        "anchor_id long, slot long, vec_id long, score long",
    )
    slots = _best(slots, ["anchor_id", "slot"], negatives, "place")
    # At most positives * negatives rows of an anchor are left, in order of their slots and so of their scores.
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("found"))
    inside = F.filter("found", lambda x: (-x["below"] >= F.col("from")) & (-x["below"] <= F.col("to")))
    answers = windows.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "one")
    )
    return answers.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("negative_id"),
        "positive_score", (-F.col("one.below")).alias("negative_score"),
    )
