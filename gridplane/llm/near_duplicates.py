"""Exact similarity join of texts on the Jaccard similarity of their word n-grams.

Candidates come from partition signatures. The domain of n-grams is cut into more parts
than two similar sets of a size band may differ in, so similar sets agree on a whole
part, and a hash of that part is a signature they share. Rows that share a signature
are candidates, and an exact count of common n-grams verifies them.

Groups of copies never turn into all their pairs. Texts with equal sets are one node.
In each bucket, everyone is first compared with one member. Only nodes that are still
apart after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.llm import texts
from gridplane.operators.union import connected_components
from gridplane.session import cut_lineage, ship_package

WORDS = 5
PERCENT = 80
SPARE = 0.25
MARK_BITS = 1024
BLOCK = 500
FILTER_BITS = 1 << 23


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text. A text of fewer words has one."""
    for data, offsets in texts.slices(column):
        starts, ends, first = texts.word_bounds(data, offsets)
        runs, first = texts.shingles(texts.word_hashes(data, starts, ends), first, words)
        for a, b in zip(first, first[1:]):
            yield np.unique(runs[a:b])


def set_id(ngrams: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(texts.mix(texts.mix(ngrams).sum(dtype=np.uint64) + np.full(1, len(ngrams), np.uint64))[0].astype(np.int64))


class Signatures:
    """Partition signatures for one least similarity, in percent.

    Size bands are so wide that similar sets lie in one band or in neighbouring ones. A
    set gets signatures for its own band and for the next, in which it may meet larger sets.
    """

    def __init__(self, percent: int):
        self.percent, self.ends = percent, [1]
        while self.ends[-1] < 1 << 40:
            self.ends.append((self.ends[-1] + 1) * 100 // percent)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        band = int(np.searchsorted(self.ends, len(ngrams)))
        found = [self.in_band(ngrams, b) for b in (band, band + 1)]
        return np.concatenate(found).view(np.int64)

    def in_band(self, ngrams: np.ndarray, band: int) -> np.ndarray:
        # Similar sets of at most ``end`` members differ in ``apart`` members at most.
        apart = (100 - self.percent) * 2 * self.ends[band] // (100 + self.percent)
        if not apart:
            return np.zeros(0, np.uint64)  # only equal sets are similar, and these are one node
        # Of ``parts`` parts, at least ``spare`` + 1 are equal in both sets. Both sets rank
        # these alike, so each can leave out its ``spare`` thinnest parts, which agree by
        # chance most often, and the highest of the equal ones remains in both.
        spare = int(np.ceil(SPARE * (apart + 1)))
        parts = apart + 1 + spare
        part = ((ngrams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, texts.mix(ngrams))
        signature = texts.mix(sums + np.arange(1, parts + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band << 40))
        return signature[np.lexsort((signature, np.bincount(part, minlength=parts)))[spare:]] >> np.uint64(16)


def sketch(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each of ``bits`` parts of a set: whether it has an odd number of members.
    Two sets differ in at least as many members as their sketches differ in bits."""
    part = (ngrams >> np.uint64(20)).astype(np.int64) % bits
    return np.packbits(np.bincount(part, minlength=bits) & 1)


def differing(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, after folding the longer to the length of the other."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def described(text: Column, words: int) -> Column:
    """``struct<size, id, mark, sketch>`` of a text's n-gram set; an empty set has only a size.

    ``mark`` is a short sketch, ``sketch`` one with a bit or more for each member.
    """

    @F.arrow_udf("size long, id long, mark binary, sketch binary")
    def describe(column: pa.Array) -> pa.Array:
        found = []
        for s in ngram_sets(column, words):
            long = sketch(s, max(MARK_BITS, 1 << (len(s) - 1).bit_length())) if len(s) else None
            short = np.bitwise_xor.reduce(long.reshape(-1, MARK_BITS // 8), axis=0).tobytes() if len(s) else None
            found.append((len(s), set_id(s), short, long.tobytes()) if len(s) else (0, None, None, None))
        kinds = {"size": pa.int64(), "id": pa.int64(), "mark": pa.binary(), "sketch": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return describe(text)


def signature_rows(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """``signature, id, size`` of all sets; a set that repeats within a task is listed once."""
    signatures = Signatures(percent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                found, ids, sizes = [np.zeros(0, np.int64)], [], []
                for ngrams in ngram_sets(batch.column(0).slice(start, 1024), words):
                    name = set_id(ngrams) if len(ngrams) else None
                    if name is None or name in seen:
                        continue
                    seen.add(name)
                    found.append(signatures.of(ngrams))
                    ids.append(name)
                    sizes.append(len(ngrams))
                count = [len(f) for f in found[1:]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(found)), pa.array(np.repeat(np.array(ids, np.int64), count)), pa.array(np.repeat(np.array(sizes, np.int64), count)),
                ], ["signature", "id", "size"])

    return docs.select(text).mapInArrow(emit, "signature long, id long, size long")


def stars(rows: DataFrame) -> DataFrame:
    """``signature, a, b, size_a, size_b``: every member ``b`` of a bucket with its least member ``a``.

    Buckets of one member vanish. Sorted rows stream through, so a bucket may have any size.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = first = np.zeros((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy() for i in range(3)])
            if not new.shape[1]:
                continue
            row = np.concatenate([first, last, new], axis=1)
            start = np.concatenate([[True], row[0, 1:] != row[0, :-1]])
            head = np.maximum.accumulate(np.where(start, np.arange(row.shape[1]), 0))
            fresh = ~start & np.concatenate([[False], row[1, 1:] != row[1, :-1]])
            fresh[: first.shape[1] + last.shape[1]] = False
            at = np.flatnonzero(fresh)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (row[0, at], row[1, head[at]], row[1, at], row[2, head[at]], row[2, at])],
                                             ["signature", "a", "b", "size_a", "size_b"])
            first, last = row[:, head[-1:]], row[:, -1:]

    dealt = rows.repartition("signature").sortWithinPartitions("signature", "id")
    return dealt.mapInArrow(pair, "signature long, a long, b long, size_a long, size_b long")


def similar_sizes(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def verified(pairs: DataFrame, docs: DataFrame, text: str, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose n-gram sets are similar. Only their texts are read again."""

    @F.arrow_udf("of long, ngrams binary")
    def pack(column: pa.Array) -> pa.Array:
        found = [(set_id(s), s.tobytes()) for s in ngram_sets(column, words)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], ["of", "ngrams"])

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out[i] = 100 * common >= percent * (len(both) - common)
        return pa.array(out)

    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = cut_lineage(ids.join(nodes.select("id", "key"), "id"))
    found = docs.filter(maybe_in(wanted, "key")).join(wanted, "key")
    sets = found.select("id", pack(F.col(text)).alias("s")).filter("s.of = id").select("id", "s.ngrams")
    left, right = sets.select(F.col("id").alias("a"), F.col("ngrams").alias("x")), sets.select(F.col("id").alias("b"), F.col("ngrams").alias("y"))
    return cut_lineage(pairs.join(left, "a").join(right, "b").filter(similar("x", "y")).select("a", "b"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` of every row: texts linked directly or in a chain.

    Two texts are linked when their n-gram sets have at least ``percent`` of their union in
    common. ``component_id`` is the least key of the group. Null and empty texts have no
    n-grams, link with nothing and keep their own key.
    """
    ship_package(docs.sparkSession)
    nodes = cut_lineage(docs.select(F.col(key).alias("key"), described(F.col(text), words).alias("s")).select("key", "s.*"))
    star = cut_lineage(stars(signature_rows(docs, text, words, percent)))
    links = near_links(docs, key, text, words, percent, nodes, star)
    labels = connected_components(links.select(F.col("a").alias("id")).union(links.select("b")), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    groups = nodes.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("key").alias("least")).join(labels, "id", "left")
    groups = cut_lineage(groups.select("id", "least", F.coalesce("label", "id").alias("label")))
    least = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "label").select("id", "component_id")
    alone = nodes.filter(F.col("id").isNull()).select("key", "size", F.col("key").alias("component_id"))
    together = nodes.filter(F.col("id").isNotNull()).join(named, "id").select("key", "size", "component_id")
    return together.unionByName(alone).select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id")


def still_apart(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """``a, b``: pairs that share a bucket but no label, and may be similar by their marks.

    ``members`` has ``signature, id, size, label, mark, blocks``. A large bucket is cut
    into blocks of about ``BLOCK`` rows, and each pair of blocks is compared on its own. With ``nearest``, each
    row of a block names only the partner with the most alike mark, so a
    row without any such pair is in none.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = members.withColumn("own", own).withColumn("other", other).select(
        "signature", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "size", "label", "mark"
    )

    def compare(rows: pa.Table, start: np.ndarray, end: int) -> np.ndarray:
        """Pairs from the cells that begin at ``start``; the last ends at ``end``."""
        ids, size, label, own, low, high = (rows.column(c).to_numpy()[:end] for c in ("id", "size", "label", "own", "low", "high"))
        marks = np.frombuffer(b"".join(rows.column("mark").to_pylist()[:end]), np.uint8).view(np.uint64).reshape(-1, MARK_BITS // 64)
        stop = np.repeat(np.concatenate([start[1:], [end]]), np.diff(start, append=end))
        best, partner = np.full(end, MARK_BITS + 1), np.full(end, -1)
        found, row, ahead = [np.zeros((2, 0), np.int64)], np.arange(end), 0
        while len(row):
            ahead += 1
            row = row[row + ahead < stop[row]]
            i, j = row, row + ahead
            fit = (label[i] != label[j]) & ((low[i] == high[i]) | (own[i] != own[j])) & (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j]))
            i, j = i[fit], j[fit]
            for k in range(0, len(i), 4096):
                x, y = i[k: k + 4096], j[k: k + 4096]
                apart = np.bitwise_count(marks[x] ^ marks[y]).sum(axis=1)
                close = (100 + percent) * apart <= (100 - percent) * (size[x] + size[y])
                if nearest:
                    for one, other in ((x, y), (y, x)):
                        better = close & (apart < best[one])
                        best[one[better]], partner[one[better]] = apart[better], other[better]
                else:
                    found.append(np.stack([ids[x[close]], ids[y[close]]]))
        has = np.flatnonzero(partner >= 0)
        found.append(np.stack([ids[has], ids[partner[has]]]))
        return np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = pa.concat_tables([kept, table]).combine_chunks() if kept is not None else table
            if kept.num_rows:
                keys = np.stack([kept.column(c).to_numpy() for c in ("signature", "low", "high")])
                start = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
                if len(start) > 1:  # the last cell may go on in the next batch
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, compare(kept, start[:-1], int(start[-1])))), ["a", "b"])
                    kept = kept.slice(start[-1])
        if kept is not None and kept.num_rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, compare(kept, np.zeros(1, int), kept.num_rows))), ["a", "b"])

    dealt = cells.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
    return dealt.mapInArrow(search, "a long, b long").distinct()


def near_links(docs: DataFrame, key: str, text: str, words: int, percent: int, nodes: DataFrame, star: DataFrame) -> DataFrame:
    """``a, b``: links between sets that join the same groups as all similar pairs would."""
    sets = nodes.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("mark").alias("mark"), F.first("sketch").alias("sketch"))

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array, size: pa.Array) -> pa.Array:
        apart = np.array([differing(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], np.int64)
        return pa.array((100 + percent) * apart <= (100 - percent) * size.to_numpy())

    def check(pairs: DataFrame) -> DataFrame:
        """Similar pairs: by their sketches first, then by their whole sets."""
        left, right = ([F.col("id").alias(i), F.col("sketch").alias(x), F.col("size").alias(n)] for i, x, n in (("a", "x", "m"), ("b", "y", "n")))
        likely = pairs.join(sets.select(*left), "a").join(sets.select(*right), "b").filter(close("x", "y", F.col("m") + F.col("n")))
        return verified(likely.select("a", "b"), docs.select(F.col(key).alias("key"), text), text, sets, words, percent)

    first = star.filter(similar_sizes("size_a", "size_b", percent)).select("a", "b").distinct()
    links = check(first)
    members = star.select("signature", F.col("a").alias("id"), F.col("size_a").alias("size")).distinct().union(star.select("signature", "b", "size_b"))
    # The first round joins most of a group through nearest partners. The second then compares
    # all rows that share a bucket, had a partner and are still apart, so no link is lost.
    for nearest in (True, False):
        labels = connected_components(members.select("id"), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        placed = members.join(labels, "id")
        split = placed.groupBy("signature").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("n"))
        # A bucket of two has no pair that isn't compared yet.
        split = split.filter((F.col("least") < F.col("most")) & (F.col("n") > (2 if nearest else 1))).select("signature", F.ceil(F.col("n") / BLOCK).alias("blocks"))
        pairs = cut_lineage(still_apart(placed.join(split, "signature").join(sets.select("id", "mark"), "id"), percent, nearest))
        links = cut_lineage(links.unionByName(check(pairs)))
        members = members.join(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "id").select("signature", "id", "size")
    return links


def maybe_in(rows: DataFrame, key: str) -> Column:
    """A test that holds for every key in ``rows`` and for few others.

    It looks keys up in a bitmap of ``FILTER_BITS`` bits, whatever the number of rows, so
    that most other rows are dropped before a join shuffles their texts.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    maps = rows.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for r in maps:
        bits[r.n - 1] = np.frombuffer(r.bits, np.uint8)
    bits = bits.ravel()

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        at = column.to_numpy()
        return pa.array((bits[at >> 3] >> (at & 7)) & 1 == 1)

    return test(bit - 1)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences, directly or in a chain."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_groups(docs, words=4, percent=85)
