"""Token counts of whole texts under a tokenizer whose tokens never hold blanks.

Such a tokenizer gives the words between blanks the same tokens wherever they stand, so each task
encodes every distinct word once. Huge texts are encoded in overlapping chunks instead: a chunk
starts inside the one before, and both are spliced behind a blank in the overlap. If the overlap
has none, it is widened.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\r\f\v"


def count_in_chunks(text: str, encode, chunk: int = 16_000, overlap: int = 200) -> int:
    """Tokens of `text`, encoded in overlapping chunks.

    encode: gives the character offset at which each token of a string starts. A splice lies where
    both chunks start a token right after a blank: nothing before a blank changes what follows it.
    """
    total = done = 0  # tokens that start before `done` are counted
    high = chunk
    starts = encode(text[:high])
    while high < len(text):
        back = overlap
        while True:
            low = max(done, high - back)
            following = low + encode(text[low : high + chunk])
            common = [k for k in np.intersect1d(starts, following) if k > done and text[k - 1] in BLANKS]
            if common or low == done:
                break
            back *= 2
        if common:
            total += int(((starts >= done) & (starts < common[-1])).sum())
            done, high, starts = common[-1], high + chunk, following
        else:  # no blank since the last splice
            high += high - done
            starts = done + encode(text[done:high])
    return total + int((starts >= done).sum())


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, huge: int = 50_000, most_words: int = 500_000) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit.

    Null and empty texts have no bytes and no tokens. Texts of over `huge` characters are encoded
    in overlapping chunks. A task remembers `most_words` words at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def count(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        known = {"": 0}

        def starts(text: str) -> np.ndarray:
            return np.array([s for s, _ in tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)

        for batch in batches:
            texts = [(t or "") for t in batch.column("text").to_pylist()]
            tokens = np.zeros(len(texts), np.int64)
            for k, text in enumerate(texts):
                if len(text) > huge:
                    tokens[k] = count_in_chunks(text, starts)
                    continue
                words = text.replace("\n", " ").split(" ")
                new = [w for w in set(words) if w not in known]
                if new:
                    if len(known) > most_words:
                        known = {"": 0}
                        new = list(set(words) - {""})
                    known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                tokens[k] = sum(map(known.__getitem__, words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
