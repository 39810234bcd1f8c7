"""Near-duplicate documents by an exact Jaccard join of their shingle sets over prefix trees.

Documents with equal sets count as one text. A text can only have a partner if enough of its
shingles occur in other documents, which settles most of a corpus at once. The rest is grouped: with
all shingles in one order, two similar sets share one among their first few, so partners always
fall into the same group. Rare shingles come first, or a common passage would join unrelated
documents. Each group becomes a prefix tree of ordered sets, in which
every set is looked up: common beginnings are compared once, and a branch is left as soon as the
shingles that remain can't reach the threshold.

A large group is mostly near copies of one text. Its sets are first compared with that centre. Those
that link with it are connected already, so only the others are looked up among all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.arrays import blobs, joined, schema_of
from salesstrata.llm.components import connected_components
from salesstrata.llm.storage import stored
from salesstrata.llm.texts import distinct, mixed, shingles, slices, words


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, counts = words(texts)
    return [distinct(shingles(hashes[a:b], size)) for a, b in zip(counts, counts[1:])]


def least_shared(n, percent: int):
    """Fewest shingles that a set of `n` must share with any partner."""
    return -(-n * percent // 100)


class PrefixTree:
    """Sets of small whole numbers, ordered alike, as a tree in depth-first order.

    Node k covers `symbols[start[k]:end[k]]`; `skip[k]` is the next node outside its branch, `up[k]`
    its parent. `holds[k]` lists the sets that end there, `longest` and `shortest` their sizes in the branch.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda k: sets[k].tolist())
        ordered = [sets[k] for k in order]
        same = [0] + [self.common(a, b) for a, b in zip(ordered, ordered[1:])] + [0]
        self.start, self.end, self.up, self.holds, symbols = [], [], [], [], []
        written, path = 0, []  # path: (node, depth at its end)
        for k, values in enumerate(ordered):
            depth = same[k]
            while path and path[-1][1] > depth:
                path.pop()
            begin = path[-1][1] if path else 0
            # Cut this set where later sets leave it, so that each shared part is a node of its own.
            cuts, lowest = {len(values)}, len(values)
            for j in range(k + 1, len(ordered) + 1):
                lowest = min(lowest, same[j])
                if lowest <= begin:
                    break
                cuts.add(lowest)
            for cut in sorted(c for c in cuts if c > begin):
                self.up.append(path[-1][0] if path else -1)
                self.start.append(written)
                symbols.append(values[begin:cut])
                written += cut - begin
                self.end.append(written)
                self.holds.append([])
                path.append((len(self.up) - 1, cut))
                begin = cut
            self.holds[path[-1][0]].append(order[k])
        self.symbols = np.concatenate(symbols)
        n = len(self.up)
        self.skip, self.longest, self.shortest = list(range(1, n + 1)), [0] * n, [2**60] * n
        for k in range(n - 1, -1, -1):
            for held in self.holds[k]:
                self.longest[k], self.shortest[k] = max(self.longest[k], len(sets[held])), min(self.shortest[k], len(sets[held]))
            if (up := self.up[k]) >= 0:
                self.skip[up] = max(self.skip[up], self.skip[k])
                self.longest[up], self.shortest[up] = max(self.longest[up], self.longest[k]), min(self.shortest[up], self.shortest[k])
        self.depth = []
        for k in range(n):
            self.depth.append((self.depth[self.up[k]] if self.up[k] >= 0 else 0) + self.end[k] - self.start[k])

    @staticmethod
    def common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[:n] != b[:n])
        return int(apart[0]) if len(apart) else n

    def partners(self, values: np.ndarray, universe: int, percent: int) -> list[int]:
        """Sets whose similarity with `values` is at least `percent` per cent."""
        member = np.zeros(universe, np.int32)
        member[values] = 1
        hits = np.concatenate(([0], np.cumsum(member[self.symbols])))
        gain = (hits[self.end] - hits[self.start]).tolist()
        shared, found, k, n, size = [0] * len(gain), [], 0, len(gain), len(values)
        while k < n:
            up = self.up[k]
            now = shared[k] = gain[k] + (shared[up] if up >= 0 else 0)
            for held in self.holds[k]:
                if 100 * now >= percent * (size + self.depth[k] - now):
                    found.append(held)
            # The most that any set below can still share, and the least that it must.
            most = min(size, now + self.longest[k] - self.depth[k])
            k = k + 1 if (100 + percent) * most >= percent * (size + self.shortest[k]) else self.skip[k]
        return found


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def linked(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets `asked` marks and all sets, without those that close a circle."""
    universe, codes, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(universe), np.int64)
    rank[np.argsort(-often, kind="stable")] = np.arange(len(universe))  # frequent shingles first: longer common beginnings
    coded = [np.sort(part) for part in np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1])]
    tree, root, links = PrefixTree(coded), list(range(len(sets))), []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for k in np.flatnonzero(asked).tolist():
        for other in tree.partners(coded[k], len(universe), percent):
            a, b = top(k), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(ids[k]), int(ids[other])))
    return links


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5, block_rows: int = 500, group_shingles: int = 100_000) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    Two texts link if their sets share at least `percent` per cent of their joint shingles;
    component_id is the smallest doc_id reachable over links. Null, empty and blank texts have no
    shingles and stay alone, as do rows without a doc_id. A group of over `group_shingles` shingles
    is split into parts of about that size. Each part meets only the sets that are not near the group's centre.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            keys = [(int(np.bitwise_xor.reduce(s)), int(mixed(s + np.uint64(1)).sum())) if len(s) else (0, 0) for s in sets]
            a, b = (np.array(x, np.uint64).view(np.int64) for x in zip(*keys))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b)], names=["doc_id", "n", "a", "b"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, n long, a long, b long"))
    blocks = signed.count() // block_rows + 1
    tasks = blocks // 8 + 1
    block_of = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    postings = {"shingle": np.uint32, "doc": np.int64, "block": np.int32}

    def scatter(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            flat = np.concatenate(sets)
            columns = {"shingle": (flat >> np.uint64(32)).astype(np.uint32), "doc": batch.column("doc_id").to_numpy()[row], "block": batch.column("block").to_numpy()[row]}
            yield blobs("bucket", (flat % np.uint64(tasks)).astype(np.int64), columns)

    def count_shared(batches):
        found = joined(batches, postings)
        ordered = np.sort(found["shingle"])
        again = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            shared = again[np.minimum(np.searchsorted(again, found["shingle"]), len(again) - 1)] == found["shingle"]
            order = np.lexsort((found["doc"][shared], found["block"][shared]))
            doc, block = found["doc"][shared][order], found["block"][shared][order]
            first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
            yield blobs("block", block[first].astype(np.int64), {"doc": doc[first], "n": np.diff(np.append(first, len(doc))).astype(np.uint32)})

    def add_up(batches):
        found = joined(batches, {"doc": np.int64, "n": np.uint32})
        doc, number = np.unique(found["doc"], return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(np.bincount(number, found["n"], minlength=len(doc)).astype(np.int64))], names=["doc_id", "shared"])

    known = docs.where("doc_id IS NOT NULL")
    counts = known.select("doc_id", "text", block_of).mapInArrow(scatter, schema_of("bucket", postings)).repartition(tasks, "bucket")
    counts = counts.mapInArrow(count_shared, "block int, doc binary, n binary").repartition(tasks, "block").mapInArrow(add_up, "doc_id long, shared long")
    hopeful = signed.join(counts, "doc_id").where(F.col("shared") >= F.ceil(F.col("n") * percent / 100))
    texts = stored(hopeful.groupBy("n", "a", "b").agg(F.min("doc_id").alias("doc_id")))  # one per distinct set

    def collect_sets(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())], names=["doc_id", "shingles"])

    # The ids are the hashed side at any size, so that the texts are neither sorted nor copied to every machine.
    sets = stored(known.join(texts.select("doc_id").hint("shuffle_hash"), "doc_id").select("doc_id", "text").mapInArrow(collect_sets, "doc_id long, shingles binary"))

    entries = {"shingle": np.uint64, "doc": np.int64, "block": np.int32}

    def scatter_sets(batches):
        for batch in batches:
            each = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            flat, row = np.concatenate(each), np.repeat(np.arange(len(each)), [len(s) for s in each])
            columns = {"shingle": flat, "doc": batch.column("doc_id").to_numpy()[row], "block": batch.column("block").to_numpy()[row]}
            yield blobs("bucket", (flat % np.uint64(tasks)).astype(np.int64), columns)

    def count_texts(batches):
        found = joined(batches, entries)
        _, number, often = np.unique(found["shingle"], return_inverse=True, return_counts=True)
        shared = often[number] > 1
        columns = {"shingle": found["shingle"][shared], "doc": found["doc"][shared], "often": often[number][shared]}
        yield blobs("block", found["block"][shared].astype(np.int64), columns)

    def rare_first(left: pa.Table, right: pa.Table) -> pa.Table:
        answer = joined(right.to_batches(), {"shingle": np.uint64, "doc": np.int64, "often": np.int64})
        order = np.argsort(answer["doc"], kind="stable")
        doc, first = np.unique(answer["doc"][order], return_index=True)
        parts = dict(zip(doc.tolist(), np.split(order, first[1:])))
        out, common = [], []
        for one, values in zip(left.column("doc_id").to_pylist(), left.column("shingles").to_pylist()):
            values = np.frombuffer(values, np.uint64)
            often, part = np.ones(len(values), np.int64), parts.get(one, order[:0])
            often[np.searchsorted(values, answer["shingle"][part])] = answer["often"][part]
            out.append(values[np.lexsort((values, often))].tobytes())
            common.append(float(often.mean()))
        return pa.table({"doc_id": left.column("doc_id"), "shingles": pa.array(out, pa.binary()), "common": pa.array(common, pa.float64())})

    placed_sets = sets.select("doc_id", "shingles", block_of)
    often = placed_sets.mapInArrow(scatter_sets, schema_of("bucket", entries)).repartition(tasks, "bucket").mapInArrow(count_texts, "block int, shingle binary, doc binary, often binary")
    sets = stored(placed_sets.groupBy("block").cogroup(often.groupBy("block")).applyInArrow(rare_first, "doc_id long, shingles binary, common double"))

    def first_shingles(batches):
        for batch in batches:
            each = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            each = [s[: len(s) - least_shared(len(s), percent) + 1] for s in each]
            flat = np.concatenate(each)
            doc = np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in each])
            yield blobs("bucket", (mixed(flat) % np.uint64(tasks)).astype(np.int64), {"shingle": flat, "doc": doc})

    def to_smallest(batches):
        found = joined(batches, {"shingle": np.uint64, "doc": np.int64})
        order = np.lexsort((found["doc"], found["shingle"]))
        shingle, doc = found["shingle"][order], found["doc"][order]
        first = np.concatenate(([True], shingle[1:] != shingle[:-1])) if len(doc) else np.zeros(0, bool)
        smallest = doc[first][np.cumsum(first) - 1] if len(doc) else doc
        pairs = np.unique(np.stack((doc, smallest), axis=1)[doc != smallest], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    near = sets.mapInArrow(first_shingles, "bucket int, shingle binary, doc binary").repartition(tasks, "bucket").mapInArrow(to_smallest, "a long, b long")
    groups = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    # What is known of a large group is repeated for 32 slices of its sets, so that they meet it in many tasks.
    each_slice = F.explode(F.sequence(F.lit(0), F.lit(31)))
    grouped = stored(sets.join(groups, "doc_id").withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(32))))
    parts_needed = F.ceil(F.sum(F.octet_length("shingles") / 8) / group_shingles).cast("int")
    # The centre is the set whose shingles are the most common ones: a copy's changes are rare.
    centre = F.max(F.struct("common", "doc_id"))["doc_id"]
    large = stored(grouped.groupBy("group").agg(parts_needed.alias("parts"), centre.alias("centre")).where("parts > 1"))
    centres = grouped.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("middle"))
    # Stored, so that Spark knows its size: while it is small, the sets need no shuffle to meet it.
    large = stored(large.join(centres, "centre")).withColumn("slice", each_slice)

    def compare_with_centre(batches):
        for batch in batches:
            pairs = zip(batch.column("shingles").to_pylist(), batch.column("middle").to_pylist())
            near = [similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in pairs]
            yield batch.drop_columns(["middle"]).append_column("near", pa.array(near, pa.bool_()))

    compared = grouped.join(large, ["group", "slice"]).select("group", "slice", "doc_id", "shingles", "parts", "centre", "middle")
    compared = stored(compared.mapInArrow(compare_with_centre, "group long, slice int, doc_id long, shingles binary, parts int, centre long, near boolean"))
    others = compared.where("NOT near").groupBy("group").agg(parts_needed.alias("other_parts")).withColumn("slice", each_slice)
    left = compared.join(others, ["group", "slice"])  # a group whose sets are all near its centre is done

    def place(part: str, other: str, asked: bool) -> list:
        return ["group", F.expr(part).alias("part"), F.expr(other).alias("other"), "doc_id", "shingles", F.lit(asked).alias("asked")]

    part, other = "CAST(pmod(xxhash64(doc_id), parts) AS INT)", "CAST(pmod(xxhash64(doc_id, 1), other_parts) AS INT)"
    small = grouped.join(large.select("group", "slice"), ["group", "slice"], "left_anti")
    placed = small.select(*place("0", "0", True))
    placed = placed.unionByName(left.select(*place(part, "explode(sequence(0, other_parts - 1))", False)))
    placed = placed.unionByName(left.where("NOT near").select(*place("explode(sequence(0, parts - 1))", other, True)))

    def join_group(table: pa.Table) -> pa.Table:
        each, asked = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], table.column("asked").to_numpy()
        links = linked(table.column("doc_id").to_numpy(), each, asked, percent) if len(each) > 1 and asked.any() else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = placed.groupBy("group", "part", "other").applyInArrow(join_group, "a long, b long")
    links = links.unionByName(compared.where("near").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))
    component = connected_components(links).withColumnRenamed("node", "doc_id")
    named = texts.join(component, "doc_id", "left").select("n", "a", "b", F.coalesce("component", "doc_id").alias("component"))
    result = signed.join(named, ["n", "a", "b"], "left")
    own = F.when(F.col("n") > 0, F.col("component"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
