"""Scores of texts under a class-based bigram model (Brown et al.).

Every word belongs to one class. A word's probability is that of its class after the class before
it, times its share of its class. Exchange clustering of the most frequent words gives the first
classes. Then every word of the vocabulary joins the class that best explains the neighbours it has in
the whole training text, again and again, as long as the likelihood grows. Words seen once stand for
unseen ones: their weight in each class is what a new word may have.

Texts are cut into blocks of numbered words. Questions about words go to the task that owns
their range of hashes, and the answers come back to each block, so no machine holds the vocabulary.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.storage import discard, stored
from salesstrata.llm.texts import slices, words

END = np.uint64(2**64 - 1)
BLOCK = {"docs": np.int64, "held_out": np.uint8, "lengths": np.uint32, "vocabulary": np.uint64, "codes": np.uint8}
QUESTION = {"word": np.uint64, "kind": np.uint8, "sides": np.uint8, "side": np.uint8, "times": np.uint32}


def exchange(bigrams: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Class of each word, from counts of word pairs (left by right), by the exchange algorithm."""
    entropy = lambda n: n * np.log(np.maximum(n, 1))
    group = np.arange(len(bigrams)) % classes
    member = np.eye(classes)[group]
    left, right = bigrams.T @ member, bigrams @ member  # per word: counts by the neighbour's class
    table = member.T @ right
    for _ in range(rounds):
        moved = 0
        for word in np.argsort(-bigrams.sum(axis=0), kind="stable"):
            old, own = group[word], bigrams[word, word]
            after, before = right[word].copy(), left[word].copy()
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            # Gain of the word's counts in each class: its row, its column, the cell where they cross, and the totals.
            cross = np.diag(table)
            gain = (entropy(table + after) - entropy(table)).sum(axis=1) + (entropy(table + before[:, None]) - entropy(table)).sum(axis=0)
            gain += entropy(cross + after + before + own) - entropy(cross + after) - entropy(cross + before) + entropy(cross)
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain -= entropy(rows + after.sum() + own + before) - entropy(rows + before)
            gain -= entropy(columns + before.sum() + own + after) - entropy(columns + after)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                moved += 1
                group[word] = new
                for sums, counts in ((left, bigrams[word]), (right, bigrams[:, word])):
                    sums[:, old] -= counts
                    sums[:, new] += counts
        if not moved:
            break
    return group


def information(table: np.ndarray) -> float:
    """What a token's class tells about the next one, in nats: the part of the likelihood that classes decide."""
    entropy = lambda n: (n * np.log(np.maximum(n, 1))).sum()
    return float(entropy(table) - entropy(table.sum(axis=0)) - entropy(table.sum(axis=1)) + entropy(table.sum())) / max(table.sum(), 1)


def find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted array `known`, or its length where it is missing."""
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return np.where(known[at] == values, at, len(known)) if len(known) else np.zeros(len(values), np.int64)


def blocks_of(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Documents (doc_id, text, held_out) as blocks of numbered words, each text closed by an end.

    A block takes texts of one partition until it has `block_tokens` tokens.
    """

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        named, ids, held_out, lengths, vocabularies, codes = zip(*parts)
        vocabulary, place = np.unique(np.concatenate(vocabularies), return_inverse=True)
        first = np.cumsum([0, *(len(v) for v in vocabularies)])
        codes = np.concatenate([place[k + part] for k, part in zip(first, codes)])
        # The codes' lowest bytes come first, then the next ones: the highest are mostly zeros, which compress well.
        codes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel()
        arrays = [np.concatenate(ids), np.concatenate(held_out), np.concatenate(lengths), vocabulary, codes]
        number = int.from_bytes(os.urandom(8), "little") >> 1
        columns = {"block": [number], "named": [np.concatenate(named).tobytes()]}
        return pa.RecordBatch.from_pydict(columns | {name: [a.tobytes()] for name, a in zip(BLOCK, arrays)})

    def number(batches):
        parts = []
        for batch in slices(batches, most=1_000_000):
            hashes, counts = words(batch.column("text"))
            vocabulary, codes = np.unique(np.insert(hashes, counts[1:], END), return_inverse=True)
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8)
            ids = batch.column("doc_id")
            named = ids.is_valid().to_numpy(zero_copy_only=False)
            parts.append((named, ids.fill_null(0).to_numpy(), held_out, (np.diff(counts) + 1).astype(np.uint32), vocabulary, codes.astype(np.uint32)))
            if sum(len(part[-1]) for part in parts) >= block_tokens:
                yield block(parts)
                parts = []
        if parts:
            yield block(parts)

    return docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(number, "block long, named binary, " + ", ".join(f"{n} binary" for n in BLOCK))


def read_block(row: dict) -> tuple[np.ndarray, ...]:
    """The arrays of one block, and for each of its tokens whether it is for training."""
    arrays = [np.frombuffer(row[name], kind) for name, kind in BLOCK.items()]
    arrays[-1] = np.ascontiguousarray(arrays[-1].reshape(4, -1).T).view("<u4").ravel()
    return *arrays, np.repeat(arrays[1] == 0, arrays[2])


def neighbour_sums(codes: np.ndarray, kind: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """How often words of each class stand before and after each word of a block.

    `codes` are its training tokens, `kind` the class of each word (`classes` if it has none yet), the
    end last. Returns the filled cells of a table with a row per word (classes before, then classes
    after) and their counts, so a word takes one row at most, however often it occurs.
    """
    tokens, end = kind[codes].astype(np.int64), kind[-1:].astype(np.int64)
    before, after = np.concatenate((end, tokens))[:-1], np.concatenate((tokens, end))[1:]
    row = codes.astype(np.int64) * 2 * classes
    sums = np.bincount(np.concatenate(((row + before)[before < classes], (row + classes + after)[after < classes])))
    cells = np.flatnonzero(sums)
    return cells, sums[cells]


def score_texts(docs: DataFrame, classes: int = 16, core: int = 1024, smoothing: float = 5.0, least_growth: float = 0.01, block_tokens: int = 1_000_000) -> DataFrame:
    """log10 probability of each row of `docs` (doc_id, text, held_out), learned from the others.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (of a unigram model that adds one to each count) and score. Null and
    empty texts are an end alone. Unseen words count as one more word. The `core` most frequent words are
    clustered first; then all words change classes until two passes add less than `least_growth` nats a token.
    Rows are scored one by one, so repeated rows and ids give a row each; an empty table gives an empty result.
    """
    if not 0 < classes < 128:
        raise ValueError("the neighbours' classes of both sides are numbered in one byte: 1 to 127 classes")
    blocks = stored(blocks_of(docs, block_tokens))
    tasks = blocks.count() // 2 + 1

    def by_bucket(row: dict, columns: dict[str, tuple]) -> pa.RecordBatch:
        """A block's words with their columns (each with the end of every word's part), by hash range."""
        bucket = (np.frombuffer(row["vocabulary"], np.uint64) >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)
        full, cuts = np.unique(bucket, return_index=True)
        cuts = np.append(cuts, len(bucket))
        parts = {name: [values[ends[a] : ends[b]].tobytes() for a, b in zip(cuts, cuts[1:])] for name, (values, ends) in columns.items()}
        return pa.RecordBatch.from_pydict({"bucket": pa.array(full, pa.int32()), "block": np.full(len(full), row["block"], np.int64), **parts})

    def ask_counts(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            *_, vocabulary, codes, taught = read_block(row)
            place = np.arange(len(vocabulary) + 1)
            yield by_bucket(row, {"word": (vocabulary, place), "n": (np.bincount(codes[taught], minlength=len(vocabulary)).astype(np.uint32), place)})

    def count(batches):
        """Training count of each asked word, and the most frequent words of this part."""
        rows = [r for batch in batches for r in batch.to_pylist()]
        asked, times = (np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in (("word", np.uint64), ("n", np.uint32)))
        word, number = np.unique(asked, return_inverse=True)
        n = np.bincount(number, times, minlength=len(word)).astype(np.int64)
        top = np.argsort(-n, kind="stable")[:core]
        top, at = top[n[top] > 0], 0
        yield pa.RecordBatch.from_pylist([{"tokens": int(n.sum()), "distinct": int((n > 0).sum())}], counted_columns)
        yield pa.RecordBatch.from_pylist([{"word": w, "n": t} for w, t in zip(word[top].view(np.int64).tolist(), n[top].tolist())], counted_columns)
        for row in rows:
            part = number[at : at + len(row["word"]) // 8]
            yield pa.RecordBatch.from_pylist([{"block": row["block"], "bucket": row["bucket"], "total": n[part].tobytes()}], counted_columns)
            at += len(part)

    numbers = ("word", "n", "tokens", "distinct", "block")
    counted_columns = pa.schema([*((name, pa.int64()) for name in numbers), ("bucket", pa.int32()), ("total", pa.binary())])
    asked = blocks.mapInArrow(ask_counts, "bucket int, block long, word binary, n binary").repartition(tasks, "bucket")
    counted = stored(asked.mapInArrow(count, ", ".join(f"{name} long" for name in numbers) + ", bucket int, total binary"))
    totals = counted.where("total IS NOT NULL").select("block", "bucket", "total")
    train_tokens, distinct_words = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("distinct")).first())
    frequent = counted.where("n > 0").orderBy(F.desc("n"), "word").limit(core).toPandas()["word"].to_numpy(np.int64)
    frequent = np.unique(np.append(frequent.view(np.uint64), END))
    size = len(frequent)

    def count_pairs(batches):
        pairs = np.zeros((size + 1) * size, np.int64)
        for row in (r for batch in batches for r in batch.to_pylist()):
            *_, vocabulary, codes, taught = read_block(row)
            word = find(frequent, vocabulary)[codes]
            before = np.concatenate(([size - 1], word[:-1]))  # the end is the last of the frequent words
            pairs += np.bincount((before * size + word)[taught & (word < size)], minlength=len(pairs))
        full = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_pydict({"pair": full, "n": pairs[full]})

    pairs = blocks.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    bigrams = np.zeros((size + 1) * size)
    bigrams[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    bigrams = bigrams.reshape(size + 1, size)[:size]
    group = np.append(exchange(bigrams, classes), classes)  # the last: words outside the core
    member = np.eye(classes)[group[:size]]
    table = member.T @ bigrams @ member

    def question(row: dict, kind: np.ndarray) -> pa.RecordBatch:
        """The words of a block with their classes and those of their neighbours."""
        *_, vocabulary, codes, taught = read_block(row)
        cells, times = neighbour_sums(codes[taught], kind, classes)
        place = np.arange(len(vocabulary) + 1)
        ends = np.searchsorted(cells, place * 2 * classes)
        columns = {"word": (vocabulary, place), "kind": (kind.astype(np.uint8), place), "sides": (np.diff(ends).astype(np.uint8), place)}
        columns |= {"side": ((cells % (2 * classes)).astype(np.uint8), ends), "times": (times.astype(np.uint32), ends)}
        return by_bucket(row, columns)

    def ask_first(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield question(row, group[find(frequent, np.frombuffer(row["vocabulary"], np.uint64))])

    def told(right: pa.Table, name: str, kind: type) -> np.ndarray:
        """One answer for each word of a block."""
        return np.frombuffer(b"".join(right.sort_by("bucket").column(name).drop_null().to_pylist()), kind)

    def ask_again(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches([question(left.to_pylist()[0], told(right, "kind", np.uint8))])

    def classify(table: np.ndarray, turn: int):
        """New classes for words without one, then for all words, then for either half in turn.

        If all words always moved at once, neighbours would chase each other without end.
        """
        steps = table + 0.1
        close = np.log(steps * steps.sum() / np.outer(steps.sum(axis=1), steps.sum(axis=0)))
        fit = np.vstack((close, close.T))  # how well each class explains a neighbour before (first rows) or after

        def answer(batches):
            rows = [r for batch in batches for r in batch.to_pylist()]
            found = {name: np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in QUESTION.items()}
            word, number = np.unique(found["word"], return_inverse=True)
            old = np.zeros(len(word), np.int64)
            old[number] = found["kind"]
            cells = np.repeat(number * 2 * classes, found["sides"]) + found["side"]
            sums = np.bincount(cells, found["times"], minlength=len(word) * 2 * classes).reshape(-1, 2 * classes)
            free = (old == classes) | (turn == 1) | ((turn > 1) & (word % np.uint64(2) == turn % 2))
            kind = np.where(free, (sums @ fit).argmax(axis=1), old)
            # The table of class pairs follows the moves; only pairs of words that both moved are counted by their old classes.
            before, after = sums[:, :classes], sums[:, classes:]
            was, now = (np.eye(classes + 1)[k][:, :classes] for k in (old, kind))
            pairs = (before.T @ (now - was) + now.T @ after).ravel().astype(np.int64)
            kind, at = kind.astype(np.uint8), 0
            for row in rows:
                part = number[at : at + len(row["word"]) // 8]
                yield pa.RecordBatch.from_pydict(
                    {"block": [row["block"]], "bucket": pa.array([row["bucket"]], pa.int32()), "kind": [kind[part].tobytes()], "pairs": pa.array([None if at else pairs], pa.list_(pa.int64()))}
                )
                at += len(part)

        return answer

    def together(answers: DataFrame, function, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, schema)

    asked_schema = "bucket int, block long, " + ", ".join(f"{name} binary" for name in QUESTION)
    asked, answers, grown = blocks.mapInArrow(ask_first, asked_schema), None, []
    while len(grown) < 4 or grown[-1] >= grown[-3] + least_growth:
        before = answers
        answers = stored(asked.repartition(tasks, "bucket").mapInArrow(classify(table, len(grown)), "block long, bucket int, kind binary, pairs array<long>"))
        if before is not None:
            discard(docs.sparkSession, before)
        table = np.zeros(classes**2)
        for cell, n in answers.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col")).collect():
            table[cell] = max(n, 0)
        table = table.reshape(classes, classes)
        grown.append(information(table))
        asked = together(answers.drop("pairs"), ask_again, asked_schema)
    answers = answers.drop("pairs").unionByName(totals, allowMissingColumns=True)

    def answered(left: pa.Table, right: pa.Table) -> tuple:
        """A block's arrays with the training count and class of each token, and the class before it."""
        n, kind = told(right, "total", np.int64), told(right, "kind", np.uint8)
        row = left.to_pylist()[0]
        ids, held_out, lengths, _, codes, taught = read_block(row)
        end = int(kind[-1])
        n, kind = n[codes], kind[codes].astype(np.int64)
        last = np.maximum.accumulate(np.where(n > 0, np.arange(1, len(n) + 1), 0))  # an unseen word leaves the class as it was
        previous = np.concatenate(([end], kind))[np.concatenate(([0], last[:-1]))]
        starts = np.cumsum(lengths.astype(np.int64)) - lengths
        previous[starts] = end
        return row, ids, held_out, lengths, taught, n, kind, previous, starts

    def count_steps(left: pa.Table, right: pa.Table) -> pa.Table:
        *_, taught, n, kind, previous, _ = answered(left, right)
        cells = np.bincount((previous * classes + kind)[taught], minlength=classes**2)
        once = np.bincount(kind[taught & (n == 1)], minlength=classes)
        return pa.table({"cell": np.arange(len(cells) + classes), "n": np.append(cells, once)})

    cells = np.zeros(classes**2 + classes)
    for row in stored(together(answers, count_steps, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))).collect():
        cells[row["cell"]] = row["n"]
    steps, once = cells[: classes**2].reshape(classes, classes), cells[classes**2 :]
    total = steps.sum(axis=0)
    share = (total + 1e-3) / (total + 1e-3).sum()
    step = (steps + smoothing * share) / (steps.sum(axis=1, keepdims=True) + smoothing)
    once = np.maximum(once, 0.5)  # every class leaves room for new words
    unseen = np.log10(step @ (once / (total + once)))
    step, total = np.log10(step), np.log10(total + once)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row, ids, held_out, lengths, _, n, kind, previous, starts = answered(left, right)
        known = n > 0
        base = np.log10((n + 1) / (train_tokens + distinct_words + 1))
        own = np.where(known, step[previous, kind] + np.log10(np.maximum(n, 1)) - total[kind], unseen[previous])
        add = lambda x: np.add.reduceat(x, starts)
        named = np.frombuffer(row["named"], bool)
        return pa.table(
            {
                "doc_id": pa.array(ids, mask=~named),
                "held_out": held_out.astype(bool),
                "n_tokens": lengths.astype(np.int64),
                "n_known": add(known.astype(np.int64)),
                "train_tokens": np.full(len(ids), train_tokens, np.int64),
                "base_score": add(base),
                "score": add(own),
            }
        )

    return together(answers, score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
