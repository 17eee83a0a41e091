"""Finds benchmark items quoted in a corpus, by SimHash fingerprints of item-sized windows.

For every item, windows of its own length slide over each text. A window without any
word run of the item can't pass the final test, so it gets no fingerprint. The others
are looked up in a multi-index: fingerprints are cut into more blocks than bits may
differ, so any two within that radius agree on a whole block, and no neighbour is
missed. Candidates are then verified by the exact weighted Jaccard similarity of
their word runs. A text shorter than an item is compared with it whole. There, the
weight of the runs in common alone rules out nearly all items that aren't similar.
Texts are read once, whole, and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.session import ship_package

WORDS = 5
SIMILARITY = 0.8
PAIRS = 1 << 20
"""Fingerprints are compared in groups of about this many pairs, which bounds memory."""
BLOCK_BYTES = 4 << 20
"""Items are matched in blocks of this many bytes, so that one block fits in every task."""


def radius_for(similarity: float) -> int:
    """Bits in which the fingerprints of similar windows may differ.

    Windows of one size that share ``similarity`` of their word runs differ in a share of
    their words, which gives each bit a chance to differ. The radius lies four standard
    deviations above the number of bits expected, so about 1 in 30,000 differs in more.
    """
    chance = np.arccos(1 - (1 - similarity) / (1 + similarity)) / np.pi
    return min(63, int(np.ceil(64 * chance + 4 * np.sqrt(64 * chance * (1 - chance)))))


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` words from every start: each bit is the majority over the words."""
    out = np.empty(len(starts), np.uint64)
    step = max(1, (1 << 18) // size)
    for low in range(0, len(starts), step):
        window = hashes[starts[low: low + step, None] + np.arange(size)]
        bits = np.unpackbits(window.view(np.uint8).reshape(len(window), size, 8), axis=2)
        out[low: low + step] = np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > size, axis=1).reshape(-1, 8).copy().view(np.uint64).ravel()
    return out


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), and which range each comes from."""
    size = high - low
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


class Items:
    """The word runs, weights and fingerprint index of one block of benchmark items."""

    def __init__(self, ids: list, column: pa.Array, words: int = WORDS, similarity: float = SIMILARITY, radius: int | None = None):
        radius = radius_for(similarity) if radius is None else radius
        self.ids, self.words, self.similarity, self.radius = np.array(ids, object), words, similarity, radius
        hashes, first = words_of(column)
        self.size = np.diff(first)
        self.runs, self.first = texts.shingles(hashes, first, words)
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        order = np.argsort(self.runs, kind="stable")
        self.known, self.at = self.runs[order], owner[order]
        self.offset = (np.arange(len(self.runs)) - self.first[owner])[order]
        # A run weighs more the fewer items hold it; one that no item holds weighs most.
        self.distinct, where = np.unique(self.runs, return_inverse=True)
        holders = np.bincount(np.unique(np.column_stack([where, owner]), axis=0)[:, 0], minlength=len(self.distinct))
        self.weight = np.log1p(len(self.ids) / holders) if len(holders) else np.zeros(0)
        self.most = np.log1p(len(self.ids))
        self.known_weight = self.weight[where][order]
        self.total = np.bincount(owner, self.weight[where], minlength=len(self.ids))
        self.prints = np.array([fingerprints(hashes, first[i: i + 1], n)[0] if n else 0 for i, n in enumerate(self.size)], np.uint64)
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.index = []
        for low, high in zip(edges, edges[1:]):
            key = self.block(self.prints, self.size, low, high)
            order = np.argsort(key, kind="stable")
            self.index.append((low, high, key[order], order))
        self.gate = np.zeros(1 << 20, bool)
        self.gate[(self.runs >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def block(prints: np.ndarray, size: np.ndarray, low: int, high: int) -> np.ndarray:
        """Bits ``low`` to ``high`` of fingerprints, joined with the window size."""
        bits = (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        return (np.asarray(size, np.uint64) << np.uint64(32)) | bits

    def near(self, prints: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item) of equal size whose fingerprints differ in ``radius`` bits at most."""
        found = [np.zeros(0, np.int64)]
        for low, high, keys, order in self.index:
            key = self.block(prints, size, low, high)
            first, last = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            total = np.cumsum(last - first)
            start = 0
            while start < len(key):
                done = total[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(total, done + PAIRS, side="right")))
                at, window = ranges(first[start:stop], last[start:stop])
                item, window = order[at], window + start
                close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
                found.append(np.unique(window[close] * len(self.ids) + item[close]))
                start = stop
        pairs = np.unique(np.concatenate(found))
        return pairs // max(1, len(self.ids)), pairs % max(1, len(self.ids))

    def alike(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of the word runs of a window and an item."""
        runs, counts = np.unique(np.concatenate([window, self.runs[self.first[item]: self.first[item + 1]]]), return_counts=True)
        own = np.searchsorted(np.sort(window), runs, side="right") - np.searchsorted(np.sort(window), runs)
        at = np.minimum(np.searchsorted(self.distinct, runs), len(self.distinct) - 1)
        weight = np.where(self.distinct[at] == runs, self.weight[at], self.most)
        return float((weight * np.minimum(own, counts - own)).sum() / (weight * np.maximum(own, counts - own)).sum())

    def search(self, column: pa.Array) -> Iterator[list[dict]]:
        """For every text, the best window of each item that it quotes."""
        for data, offsets in texts.slices(column):
            starts, ends, first = texts.word_bounds(data, offsets)
            hashes = texts.word_hashes(data, starts, ends)
            found: list[dict[int, tuple]] = [{} for _ in range(len(offsets) - 1)]
            for size in sorted({self.words, *self.size[(self.size > 0) & (self.size < self.words)]}):
                self.match(hashes, first, int(size), found)
            yield from ([{"item_id": self.ids[i], "first_word": a, "last_word": b, "similarity": s} for i, (s, a, b) in sorted(f.items())] for f in found)

    def match(self, hashes: np.ndarray, first: np.ndarray, run: int, found: list[dict[int, tuple]]) -> None:
        """Look for the items whose runs have ``run`` words."""
        if len(hashes) < run:
            return
        factor = texts.powers(run + 1)
        rolled = sum(hashes[k: len(hashes) - run + 1 + k] * factor[k] for k in range(run))
        rolled = texts.mix(rolled + np.uint64(run if run < self.words else 0))
        place = np.flatnonzero(self.gate[(rolled >> np.uint64(44)).astype(np.int64)])
        hit, which = ranges(np.searchsorted(self.known, rolled[place]), np.searchsorted(self.known, rolled[place], side="right"))
        item, place = self.at[hit], place[which]
        text = np.searchsorted(first, place, side="right") - 1
        size = self.size[item]
        inside = place + run <= first[text + 1]
        fits = (size <= first[text + 1] - first[text]) & inside
        for t, i in zip(*self.larger(text[inside & ~fits], item[inside & ~fits], self.known_weight[hit][inside & ~fits])):
            self.rate(rolled, first, run, first[t], first[t + 1] - first[t], i, found)
        start = np.clip(place - self.offset[hit], first[text], np.maximum(first[text + 1] - size, first[text]))
        window = np.unique(np.column_stack([start, size])[fits], axis=0)
        if not len(window):
            return
        prints = np.empty(len(window), np.uint64)
        for size in np.unique(window[:, 1]):
            mine = window[:, 1] == size
            prints[mine] = fingerprints(hashes, window[mine, 0], int(size))
        for w, i in zip(*self.near(prints, window[:, 1])):
            self.rate(rolled, first, run, *window[w], i, found)

    def larger(self, text: np.ndarray, item: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, item) that may be similar, of texts shorter than the item.

        Each entry is a run in common. Similar ones share at least ``similarity`` of the
        item's weight, since their union weighs no less than the item.
        """
        pairs, which = np.unique(text * len(self.ids) + item, return_inverse=True)
        text, item = pairs // max(1, len(self.ids)), pairs % max(1, len(self.ids))
        enough = np.bincount(which, weight, minlength=len(pairs)) >= self.similarity * self.total[item] - 1e-9
        return text[enough], item[enough]

    def rate(self, rolled: np.ndarray, first: np.ndarray, run: int, start: int, size: int, item: int, found: list[dict[int, tuple]]) -> None:
        """Note the window of ``size`` words from ``start`` if it is the most similar to the item so far."""
        similarity = self.alike(rolled[start: start + max(1, size - run + 1)], item)
        text = int(np.searchsorted(first, start, side="right")) - 1
        span = (similarity, int(start - first[text]), int(start - first[text] + size))
        if similarity >= self.similarity and (item not in found[text] or (-similarity, span[1]) < (-found[text][item][0], found[text][item][1])):
            found[text][item] = span


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and the first word of each, plus an end mark."""
    hashes, first, done = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for data, offsets in texts.slices(column):
        starts, ends, words = texts.word_bounds(data, offsets)
        hashes.append(texts.word_hashes(data, starts, ends))
        first.append(words[1:] + done)
        done += len(starts)
    return np.concatenate(hashes), np.concatenate(first)


def item_blocks(items: DataFrame, key: str, text: str, block_bytes: int, **options) -> Iterator[Items]:
    """The items, read partition by partition, in blocks of bounded size."""
    ids, rows, size = [], [], 0
    for r in items.select(key, text).filter(F.length(text) > 0).toLocalIterator():
        ids.append(r[0])
        rows.append(r[1])
        size += len(r[1].encode())
        if size >= block_bytes:
            yield Items(ids, pa.array(rows, pa.string()), **options)
            ids, rows, size = [], [], 0
    if ids:
        yield Items(ids, pa.array(rows, pa.string()), **options)


def quotations(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               block_bytes: int = BLOCK_BYTES, **options) -> DataFrame:
    """``docs`` with a column ``quotes``: one struct (item_id, first_word, last_word,
    similarity) for each item that the text quotes.

    Word numbers count from 0 and the last is exclusive. An item shorter than
    ``WORDS`` words is one run. Null and empty texts quote nothing, and null or empty
    items are never quoted. Equal items are all reported.
    """
    ship_package(docs.sparkSession)
    id_type = items.schema[item_key].dataType.simpleString()
    kind = f"array<struct<item_id:{id_type},first_word:int,last_word:int,similarity:double>>"
    quotes = F.array().cast(kind)
    for block in item_blocks(items, item_key, item_text, block_bytes, **options):
        quotes = F.concat(quotes, searched(F.col(text), block, kind))
    return docs.withColumn("quotes", quotes)


def searched(text, block: Items, kind: str):
    """The quotations of one block of items in a text column."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_type(_parse_datatype_string(kind))

    @F.arrow_udf(kind)
    def search(column: pa.Array) -> pa.Array:
        return pa.array(list(block.search(column)), arrow)

    return search(text)


def document_quotations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it quotes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return quotations(docs, items).select("doc_id", F.explode("quotes").alias("q")).select("doc_id", "q.*")
