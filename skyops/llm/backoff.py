"""Katz backoff language model of a corpus, and every text's probability under it.

Tokens are the lower-cased words of a text and one end. The probability of a token after the ``order`` - 1
tokens before it is its discounted share of what followed them in training; for a token that never did,
it is what the discounts left over, spread in proportion to the probabilities of one order less. Counts
up to DISCOUNTED are discounted by Good-Turing. All words without a count share one class, as one token.

The tables of counts and of backoff weights lie in buckets of the key space. A block of text sends each
of its distinct n-grams with its count to the n-gram's bucket and hears the total. One of the blocks that
hold an n-gram, its owner, adds it to the sums of its context; these make the weight of the context:

    weight = (1 - sum of discounted shares) / (1 - sum of the same tokens' probabilities of lower order)

so that the probabilities after every context add up to one.

Null texts count as empty and consist of their end. A null id is never held out. Repeated rows count as
often as they occur. Columns other than the two named ones are not looked at.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyops.llm import blocks as B

DISCOUNTED = 5
END, START = np.uint64(0), np.uint64(1)  # keys that no word has
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double")


def score(docs: DataFrame, order: int = 2, folds: int = 7, fold: int = 2, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Train on the documents outside one fold and score all: log10 probabilities and what is known of each text.

    A document is held out if the CRC-32 of its id, written as text, leaves ``fold`` when divided by
    ``folds``. ``base_score`` is the score of a model of single tokens with one added to every count.
    """
    buckets = B.parallelism(docs.sparkSession)
    packed = B.pack(docs, id_col, text_col, 2 * B.BLOCK_BYTES)  # larger blocks repeat fewer n-grams
    held = lambda ids: np.array([i != B.NO_ID and crc32(str(i).encode()) % folds == fold for i in ids.tolist()], bool)

    def model(block, replies):
        return Model(block, held(block.ids), buckets, replies)

    def asks(step):
        return lambda block, replies: pa.Table.from_batches([B.asks_of(block.block, step(model(block, replies)))])

    answers = B.answer(B.ask(packed, lambda block: model(block, {}).count_messages(1)), buckets, _total)
    for n in range(2, order + 1):
        for step, reply in ((lambda m, n=n: m.count_messages(n), _total), (lambda m, n=n: m.context_messages(n), _weights)):
            asked = B.finish(packed, answers, asks(step), B.ASK_SCHEMA)
            level = 2 * n - 3 + (reply is _weights)
            answers = answers.unionByName(B.answer(asked, buckets, reply).withColumn(
                "bucket", F.col("bucket") + level * buckets))
    return B.finish(packed, answers, lambda block, replies: model(block, replies).scores(order), SCORE_SCHEMA)


class Model:
    """A block's tokens and what the replies so far say about them."""

    def __init__(self, block: B.Block, held: np.ndarray, buckets: int, replies: dict[int, bytes]):
        self.ids, self.held, self.buckets = block.ids, held, buckets
        keys, sizes = [], []
        for part in block.parts():
            data, starts, ends, begins = B.words(part)
            word = np.maximum(B.word_keys(data, starts, ends), np.uint64(2))
            keys.append(np.insert(word, begins[1:], END))
            sizes.append(np.diff(begins) + 1)
        self.word, sizes = np.concatenate(keys), np.concatenate(sizes)
        self.doc = np.repeat(np.arange(sizes.size), sizes)
        self.place = np.arange(self.word.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.train = ~held[self.doc]
        self.levels: list[list[np.ndarray]] = []
        for level in range(max(replies, default=-1) // buckets + 1):
            parts = [B.expand(replies[level * buckets + b]) for b in range(buckets)]
            self.levels.append([np.concatenate([p[i] for p in parts]) for i in range(len(parts[0]) - 1)]
                               + [np.sum([p[-1] for p in parts], axis=0)])

    def context(self, n: int) -> np.ndarray:
        """Keys of the n - 1 tokens before each token."""
        key = np.full(self.word.size, n, np.uint64)
        for back in range(n - 1, 0, -1):
            before = np.full(self.word.size, START)
            before[back:] = np.where(self.place[back:] >= back, self.word[:-back], START)
            key = B.mix(key * np.uint64(3) + before)
        return key

    def grams(self, n: int) -> np.ndarray:
        return self.word if n == 1 else B.mix(self.context(n) * np.uint64(3) + self.word)

    def _to_buckets(self, keys: np.ndarray, *columns: np.ndarray, exact: bool = False):
        """A message for every bucket, also where nothing is asked, since each reply has the bucket's totals."""
        keys_ = B.mix(keys)
        order = np.argsort(keys_)
        keys_ = keys_[order]
        cuts = np.searchsorted(B.bucket_of(keys_, self.buckets), np.arange(self.buckets + 1))
        columns = [c[order] for c in columns]
        for b in range(self.buckets):
            part = slice(cuts[b], cuts[b + 1])
            key = keys_[part]
            # Within a bucket 40 bits tell n-grams apart; words, whose counts are exact, keep all 64.
            names = (key,) if exact else (key.astype(np.uint32), (key >> np.uint64(32)).astype(np.uint8))
            yield b, B.squeeze(*names, *(c[part] if c.dtype.kind == "f" else B.narrow(c[part]) for c in columns))

    def count_messages(self, n: int):
        keys, which = np.unique(self.grams(n), return_inverse=True)
        return self._to_buckets(keys, np.bincount(which, self.train, keys.size).astype(np.int64), exact=n == 1)

    def _of_tokens(self, keys: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        """Values given in the order of ``_to_buckets``, for each token."""
        keys, which = np.unique(keys, return_inverse=True)
        rank = np.empty(keys.size, np.int64)
        rank[np.argsort(B.mix(keys))] = np.arange(keys.size)
        return [v[rank[which]] for v in values]

    def chance(self, n: int) -> np.ndarray:
        """Probability of each token after the n - 1 tokens before it."""
        if n == 1:
            count, _ = self._of_tokens(self.word, self.levels[0][:2])
            tokens, _, *often = self.levels[0][2].tolist()
            kept = discounts(often)
            lost = sum((1 - kept[r]) * r * often[r - 1] for r in range(1, DISCOUNTED + 1))
            total = tokens if lost > 0 else tokens + 1
            return np.where(count > 0, kept[np.minimum(count, DISCOUNTED + 1)] * count, max(lost, 1) if not lost else lost) / total
        count, _ = self._of_tokens(self.grams(n), self.levels[2 * n - 3][:2])
        kept = discounts(self.levels[2 * n - 3][2].tolist()[2:])
        total, weight = self._of_tokens(self.context(n), self.levels[2 * n - 2][:2])
        return np.where(count > 0, kept[np.minimum(count, DISCOUNTED + 1)] * count / np.maximum(total, 1),
                        weight * self.chance(n - 1))

    def context_messages(self, n: int):
        """For each context: over the n-grams that the block owns, those of each low count, all counts, lower probabilities."""
        grams, contexts = self.grams(n), self.context(n)
        count, owned = self._of_tokens(grams, self.levels[2 * n - 3][:2])
        _, first = np.unique(grams, return_index=True)
        once = np.zeros(grams.size, bool)
        once[first] = True
        once &= owned.astype(bool)
        keys, which = np.unique(contexts, return_inverse=True)
        which, count, lower = which[once], count[once], self.chance(n - 1)[once]
        sums = lambda w: np.bincount(which, w, keys.size)
        kept = discounts(self.levels[2 * n - 3][2].tolist()[2:])
        low = [sums(count == r).astype(np.int64) for r in range(1, DISCOUNTED + 1)]
        # The discounts are the same for all contexts, so they travel with the message, not with each context.
        for b, message in self._to_buckets(keys, *low, sums(count).astype(np.int64), sums(lower)):
            yield b, B.squeeze(*B.expand(message), kept)

    def scores(self, order: int) -> pa.Table:
        count, _ = self._of_tokens(self.word, self.levels[0][:2])
        tokens, types = self.levels[0][2].tolist()[:2]
        total = lambda w: np.bincount(self.doc, w, self.ids.size)
        return pa.table([
            B.id_array(self.ids), pa.array(self.held), pa.array(np.bincount(self.doc, minlength=self.ids.size), pa.int64()),
            pa.array(total(count > 0).astype(np.int64)), pa.array(np.full(self.ids.size, tokens), pa.int64()),
            pa.array(total(np.log10((count + 1.0) / (tokens + types + 1)))),
            pa.array(total(np.log10(np.maximum(self.chance(order), 1e-300))))],
            names=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])


def discounts(often: list[float]) -> np.ndarray:
    """The share of a count that is kept, by count; often[r - 1] n-grams occur r times.

    Good-Turing's estimate for counts up to DISCOUNTED, and all of larger ones. Where few n-grams give no
    usable estimate, half a count is taken off.
    """
    kept = np.ones(DISCOUNTED + 2)
    tail = (DISCOUNTED + 1) * often[DISCOUNTED] / often[0] if often[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good = ((r + 1) * often[r] / (r * often[r - 1]) - tail) / (1 - tail) if often[r - 1] and tail < 1 else 0.0
        kept[r] = good if 0 < good < 1 else (r - 0.5) / r
    return kept


def _split(flat: np.ndarray, parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    return np.split(flat, np.cumsum([p[0].size for p in parts])[:-1])


def _keys(parts: list[list[np.ndarray]], exact: bool) -> np.ndarray:
    if exact:
        return np.concatenate([p[0] for p in parts])
    return np.concatenate([p[0].astype(np.uint64) | p[1].astype(np.uint64) << np.uint64(32) for p in parts])


def _total(messages: list[bytes]):
    """For each n-gram of each block its total count and whether the block owns it; for all the bucket's totals."""
    parts = [B.expand(m) for m in messages]
    counts = np.concatenate([p[-1] for p in parts]).astype(np.int64)
    _, which = np.unique(_keys(parts, len(parts[0]) == 2), return_inverse=True)
    total = np.bincount(which, counts).astype(np.int64)
    counted = np.flatnonzero(counts)
    _, first = np.unique(which[counted], return_index=True)
    owned = np.zeros(counts.size, bool)
    owned[counted[first]] = True
    often = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    sums = np.array([total.sum(), np.count_nonzero(total), *often])
    for t, o in zip(_split(total[which], parts), _split(owned, parts)):
        yield B.squeeze(B.narrow(t), o.astype(np.uint8), sums)


def _weights(messages: list[bytes]):
    """For each context of each block its total count and its backoff weight."""
    parts = [B.expand(m) for m in messages]
    _, which = np.unique(_keys(parts, False), return_inverse=True)
    sums = [np.bincount(which, np.concatenate([p[i] for p in parts])) for i in range(2, DISCOUNTED + 4)]
    kept, total, lower = parts[0][-1], sums[DISCOUNTED], sums[DISCOUNTED + 1]
    lost = sum((1 - kept[r]) * r * sums[r - 1] for r in range(1, DISCOUNTED + 1))
    full = (lost <= 0) & (total > 0)  # no count is discounted: one more is kept for what never followed
    lost, total = np.where(full, 1, lost), total + full
    weight = np.where(total > 0, lost / np.maximum(total, 1) / np.maximum(1 - lower, 1e-12), 1.0)
    for t, w in zip(_split(total[which].astype(np.int64), parts), _split(weight[which], parts)):
        yield B.squeeze(B.narrow(t), w, np.zeros(1))
