"""The language of a text by the nearest of several centroids per language.

A text becomes a vector of weighted counts of its short runs of letters, of
length one.  Each language has a few centroids, found by clustering its texts,
so that different kinds of text keep their own.  The nearest centroid by cosine
names the language, and a text that is farther from it than nearly all texts it
was learned from is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import add_columns
from tripyard.llm.textarrays import letter_ngrams, slices

SIZES, BITS = range(2, 4), 12
CENTROIDS, ROUNDS = 4, 8
# Share of a centroid's own texts that may lie beyond its radius.
BEYOND = 0.005
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def counts(texts: pa.Array):
    """Counts of letter runs for consecutive rows, damped by a square root."""
    for _, _, data, offsets in slices(texts, max_rows=512):
        starts, runs = letter_ngrams(data, offsets, SIZES, BITS)
        total = np.zeros((len(offsets) - 1) << BITS)
        for at, gram in runs:
            row = np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(at, starts)))
            total += np.bincount((row << BITS) + gram[: len(row)], minlength=len(total))
        yield np.sqrt(total.reshape(-1, 1 << BITS))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class LanguageModel:
    def __init__(self, rarity: np.ndarray, centroids: np.ndarray, names: list[str], reach: np.ndarray):
        self.rarity, self.centroids, self.names, self.reach = rarity, centroids, names, reach

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's nearest centroid, and its cosine."""
        cosines = [_unit(c * self.rarity) @ self.centroids.T for c in counts(texts)]
        cosines = np.concatenate([np.zeros((0, len(self.names))), *cosines])
        best = cosines.argmax(1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Cluster the texts of each language; needs at least one text."""
    known = np.concatenate(list(counts(texts))).astype(np.float32)
    rarity = np.log((1 + len(known)) / (1 + (known > 0).sum(0))) + 0.1
    known, of = _unit(known * rarity), np.array(languages, object)
    rng = np.random.default_rng(3)
    centroids, names, reach = [], [], []
    for name in sorted(set(languages)):
        mine = known[of == name]
        centre = mine[rng.permutation(len(mine))[:CENTROIDS]]
        for _ in range(ROUNDS):
            home = (mine @ centre.T).argmax(1)
            centre = _unit(np.stack([mine[home == k].sum(0) if (home == k).any() else centre[k] for k in range(len(centre))]))
        near = mine @ centre.T
        home = near.argmax(1)
        for k in range(len(centre)):
            own = near[home == k, k]
            centroids.append(centre[k])
            names.append(name)
            reach.append(np.quantile(own, BEYOND) if len(own) else 1.0)
    return LanguageModel(rarity, np.array(centroids), names, np.array(reach))


def language_sample(docs: DataFrame, held_out: Column, per_language: int) -> pa.Table:
    """Texts with a known language, about ``per_language`` of each, chosen by a hash of their number.

    Only the counts of texts per language and this sample come to the driver.
    """
    known = docs.where(~held_out).where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return known.select("text", "lang").limit(0).toArrow()
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n) * 1_000_000)])
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit[F.col("lang")]).select("text", "lang").toArrow()


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` for each whole text.

    A null text or one without a letter is ``und`` with score 0 and rejected, as
    is every text when there was nothing to learn from (``model`` is None).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        spoken = np.array([bool(_LETTER.search(t.as_py() or "")) for t in texts], bool)
        if model is None:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), pa.array(np.ones(len(texts), bool))]
        best, cosine = model.nearest(texts)
        names = [model.names[b] if s else UNKNOWN for b, s in zip(best, spoken)]
        return [pa.array(names, pa.string()), pa.array(np.where(spoken, cosine, 0.0)), pa.array(~spoken | (cosine < model.reach[best]))]

    return add_columns(docs, text_col, "lang_pred string, score double, rejected boolean", predict)
