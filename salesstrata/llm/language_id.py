"""Language identification by prediction by partial matching over bytes.

Every language has a tree of byte contexts of up to `max_order` bytes with the bytes seen after
each. A byte costs -log2 of its share in the longest context that knows it; each longer context
that does not adds the cost of its escape (its distinct followers over its total plus those).
The language under which a whole text has the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstrata.llm.texts import flat_bytes, slices

UNDETERMINED = "und"


def gram_codes(texts: pa.Array, max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the `max_order` bytes before it as one number, the byte itself lowest.

    Places before the start of a text hold zeros.
    """
    data, offsets = flat_bytes(texts)
    codes = data.astype(np.uint64)
    for back in range(1, max_order + 1):
        shifted = np.zeros(len(data), np.uint64)
        shifted[back:] = data[:-back]
        early = (offsets[:-1, None] + np.arange(back)).ravel()
        shifted[early[early < len(data)]] = 0
        codes |= shifted << np.uint64(8 * back)
    return codes, offsets


class Grams:
    """Sorted codes with a slot table in front: most look-ups need no search."""

    def __init__(self, codes: np.ndarray, bits: int = 21):
        self.__setstate__((codes, bits))

    def __getstate__(self) -> tuple[np.ndarray, int]:
        """Only the codes travel to the tasks, which fill the slots again."""
        return self.codes, self.bits

    def __setstate__(self, state: tuple[np.ndarray, int]) -> None:
        self.codes, self.bits = state
        self.shift = np.uint64(64 - self.bits)
        self.slots = np.zeros(2**self.bits, np.int32)
        self.slots[self.slot(self.codes)] = np.arange(len(self.codes), dtype=np.int32)

    def slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each code, and whether the code is known at all."""
        rows = self.slots[self.slot(codes)]
        known = self.codes[rows] == codes
        rest = np.flatnonzero(~known)
        rows[rest] = np.minimum(np.searchsorted(self.codes, codes[rest]), len(self.codes) - 1)
        known[rest] = self.codes[rows[rest]] == codes[rest]
        return rows, known


class ContextTrees:
    """Frozen code lengths in bits of all languages' context trees."""

    def __init__(self, counts: pd.DataFrame, max_order: int):
        """counts: lang, depth (context bytes), code (context and byte), n."""
        self.max_order = max_order
        self.languages = sorted(counts["lang"].unique())
        column = {name: k for k, name in enumerate(self.languages)}
        self.grams, self.costs, self.contexts, self.escapes = [], [], [], []
        for depth in range(max_order + 1):
            part = counts[counts["depth"] == depth]
            codes, row = np.unique(part["code"].to_numpy().astype(np.uint64), return_inverse=True)
            n = np.zeros((len(codes), len(column)))
            n[row, part["lang"].map(column)] = part["n"]
            contexts, of = np.unique(codes >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(column)))
            np.add.at(total, of, n)
            np.add.at(distinct, of, n > 0)
            every = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / every), 0)
            if depth:
                shorter, _ = self.grams[-1].find(codes & np.uint64(256**depth - 1))
                lower = self.costs[-1][shorter]
            else:
                lower = 8.0
            cost = np.where(n > 0, -np.log2(np.maximum(n, 1) / every[of]), escape[of] + lower)
            self.grams.append(Grams(codes))
            self.costs.append(cost.astype(np.float32))
            self.contexts.append(Grams(contexts, bits=18))
            self.escapes.append(escape.astype(np.float32))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text under each language (rows by columns); an empty text takes none."""
        codes, offsets = gram_codes(texts, self.max_order)
        bits = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for depth in range(self.max_order, -1, -1):
            here = codes if len(left) == len(codes) else codes[left]
            rows, known = self.grams[depth].find(here & np.uint64(256 ** (depth + 1) - 1))
            if known.all() and len(left) == len(codes):
                bits = self.costs[depth][rows]
                left = left[:0]
                break
            bits[left[known]] += self.costs[depth][rows[known]]
            left, here = left[~known], here[~known]
            context, seen = self.contexts[depth].find((here >> np.uint64(8)) & np.uint64(256**depth - 1))
            bits[left[seen]] += self.escapes[depth][context[seen]]
        bits[left] += 8.0
        out = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            out[full] = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.float64)
        return out


def fit(docs: DataFrame, max_order: int = 3, sample_bytes: int = 4_000_000) -> ContextTrees | None:
    """Context trees of every non-null `lang` of `docs` (text, lang); None without any.

    Each language learns from whole texts, chosen by a hash of the text, of about `sample_bytes`
    bytes in all, or from all of its texts if they are shorter. The text with the smallest hash is
    always among them, so a language of a few very long texts is learned too.
    """
    docs = docs.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    place = F.pmod(F.xxhash64("text"), F.lit(10**6))
    sizes = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n"), F.min(place).alias("least")).collect()
    if not sizes:
        return None
    spark = docs.sparkSession
    shares = spark.createDataFrame([(r["lang"], sample_bytes / r["n"], r["least"]) for r in sizes], "lang string, share double, least long")
    seen = docs.join(F.broadcast(shares), "lang").where((place < F.col("share") * 10**6) | (place == F.col("least")))

    def count(batches):
        for batch in slices(batches, most=2_000_000):
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                codes, _ = gram_codes(batch.column("text").filter(pa.array(langs == lang)), max_order)
                for depth in range(max_order + 1):
                    grams, n = np.unique(codes & np.uint64(256 ** (depth + 1) - 1), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([lang] * len(n)), "depth": np.full(len(n), depth, np.int32), "code": grams.astype(np.int64), "n": n.astype(np.int64)}
                    )

    counts = seen.select("lang", "text").mapInArrow(count, "lang string, depth int, code long, n long")
    return ContextTrees(counts.groupBy("lang", "depth", "code").agg(F.sum("n").alias("n")).toPandas(), max_order)


def lettered() -> Column:
    """Whether `text` holds a letter; false for null."""
    return F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))


def identify(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """`docs` (text and any other columns) with `lang_pred`, `score` and `bits_per_byte`.

    The score is the winner's share of the likelihood, 0 to 1. `bits_per_byte` is the length of the text's code
    under it; text in none of the languages takes 8 or more. Null texts, texts without a letter and everything
    under an empty model are `und` with score 0 and 8 bits. Ties go to the first name. Repeated rows each get a result.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "bits_per_byte": T.DoubleType()}
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in added.items())])
    names = [f.name for f in kept]
    if model is None:
        return docs.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(8.0).alias("bits_per_byte"))

    def predict(batches):
        found = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches, most=250_000):  # every byte takes a number per language
            bits = model.code_lengths(batch.column("text"))
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            known = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            size = np.maximum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), 1)
            each = np.where(known, bits.min(axis=1) / size, 8.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(found[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, share, 0.0)), pa.array(each)],
                names=schema.names,
            )

    return docs.select(*names, lettered().alias("_lettered")).mapInArrow(predict, schema)
