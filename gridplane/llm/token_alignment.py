"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Every text is encoded by a byte-level tokenizer (A) and a piece tokenizer (B). A token of A
and one of B are linked where their bytes overlap. How often a pair is linked in the whole
corpus is its score, which says how far the tokens stand for each other.

The pairs are kept as an inverted index. Documents are dealt into blocks, and every pair
has, in each block, a compressed bitmap of the documents that hold it. More bitmaps, the
planes, hold the binary digits of how often it is linked there beyond the first time. Blocks
share no documents, so the union of a pair's bitmaps is their list, and its size the sum of
their set bits. Scores then return to the documents through the same bitmaps.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridplane.session import ship_package, stored

BLOCK = 4096
"""Most documents in one block; a full bitmap has this many bits."""

BLOCK_BYTES = 1 << 22
"""A block ends after about this many bytes of text, which bounds a task's memory."""

SLICE_BYTES = 1 << 19
"""Texts are encoded in groups of about this many bytes."""

PART = 1 << 16
"""Longer texts are encoded in parts of at least this many characters."""

COPIES = 16
"""Scores are copied this often where they are joined, to split pairs that most blocks hold."""

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level tokenizers split a text before they merge bytes."""

_CUT = re.compile(r"(?<=\w) (?=\w)")
_LONG_GAP = re.compile(r"\s{500}")
_ENCODED = """row {row}, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
a int, b int, plane int, docs binary"""


def parts(text: str) -> list[str]:
    """The text cut at single spaces between two words, where no token of A or B reaches across.

    The space itself is left out. Texts below ``PART`` characters, or without such a space,
    stay whole.
    """
    found, first = [], 0
    while len(text) - first > PART and (cut := _CUT.search(text, first + PART)):
        found.append(text[first: cut.start()])
        first = cut.end()
    return [*found, text[first:]]


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        # Byte-level tokens write printable Latin-1 bytes as themselves and the others from U+0100 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [v for v in range(256) if v not in shown]
        value = {chr(v): v for v in shown} | {chr(256 + i): v for i, v in enumerate(hidden)}
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(map(value.__getitem__, name)): i for name, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = Tokenizer.from_str(byte_level)
        self.slow_a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = {i: token for token, i in ranks.items()}
        self.a_bytes = [names.get(i, b"") for i in range(max(names) + 1)]
        piece = self.b.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def encode_a(self, text: str) -> list[int]:
        """Token ids by A. tiktoken is the faster library, but long runs of white space overflow its stack."""
        return self.slow_a.encode(text, add_special_tokens=False).ids if _LONG_GAP.search(text) else self.a.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of a space and each text, by A and by B.

        A text that is null or empty, or that either tokenizer changes, has none.
        """
        cut = [parts(t) if t else [] for t in texts]
        flat = [p for t in cut for p in t]
        a = iter([self.encode_a(" " + p) for p in flat])
        b = iter(self.b.encode(flat, num_threads=1) if flat else [])
        ids_a, ids_b = [], []
        for text, pieces in zip(texts, cut):
            one, two = ([i for _ in pieces for i in next(side)] for side in (a, b))
            whole = f" {text}".encode()
            same = text and b"".join(map(self.a_bytes.__getitem__, one)) == whole == b"".join(map(self.b_bytes.__getitem__, two))
            ids_a.append(one if same else [])
            ids_b.append(two if same else [])
        return ids_a, ids_b


@functools.lru_cache(maxsize=2)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """The pair for two model files; a worker loads them once."""
    return TokenizerPair(byte_level, pieces)


def _written(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All ids in decimal, each followed by its mark, and where each one ends."""
    tens = 10 ** np.arange(len(str(ids.max(initial=0))) - 1, -1, -1)
    digits = np.column_stack([ids[:, None] // tens % 10 + 48, marks]).astype(np.uint8)
    kept = np.column_stack([(ids[:, None] >= tens) | (tens == 1), np.ones(len(ids), bool)])
    return digits[kept].tobytes(), np.cumsum(kept.sum(axis=1))


def align(ids_a: list[list[int]], ids_b: list[list[int]], sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of every text, then text, A id and B id of every link.

    The tokens of both sides of a text have the same bytes. Bytes at which tokens of both
    sides end cut them into groups; a text's groups are hashed as written, like ``1,2|7;3|8``.
    """
    n_a, n_b = (np.array([len(t) for t in side], np.int64) for side in (ids_a, ids_b))
    a, b = (np.fromiter((i for t in side for i in t), np.int64, int(n.sum())) for side, n in ((ids_a, n_a), (ids_b, n_b)))
    end_a, end_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    common = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
    last_a, last_b = end_a == common[group_a], end_b == common[group_b]
    through_a, through_b = np.searchsorted(end_a, common, side="right"), np.searchsorted(end_b, common, side="right")
    ids, marks = np.zeros((2, len(a) + len(b)), np.int64)
    for side, place, last, mark in ((a, np.arange(len(a)) + np.concatenate([[0], through_b])[group_a], last_a, b"|"), (b, np.arange(len(b)) + through_a[group_b], last_b, b";")):
        ids[place], marks[place] = side, np.where(last, mark[0], ord(","))
    text, ends = _written(ids, marks)
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    first = np.searchsorted(end_b, end_a - sizes_a[a], side="right")
    links = np.searchsorted(end_b - sizes_b[b], end_a) - first
    owner = np.repeat(np.arange(len(n_a)), n_a)
    at_b = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links - first, links)
    counts = {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[last_a], minlength=len(n_a)),
        "n_links": np.bincount(owner, links, minlength=len(n_a)).astype(np.int64),
        "groups_sha256": [hashlib.sha256(text[i: j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])],
    }
    return counts, np.repeat(owner, links), np.repeat(a, links), b[at_b]


def bitmaps(owner: np.ndarray, docs: np.ndarray) -> pa.Array:
    """One compressed bitmap for each run of equal ``owner``, over its ascending ``docs``.

    Few documents are listed as 16-bit numbers; many are ``BLOCK`` bits. The shorter form
    is taken, and a full bitmap is known by its size.
    """
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, int)
    count = np.diff(np.concatenate([first, [len(owner)]]))
    full = count * 2 >= BLOCK // 8
    offsets = np.concatenate([[0], np.cumsum(np.where(full, BLOCK // 8, count * 2))])
    out = np.zeros(offsets[-1], np.uint8)
    run = np.repeat(np.arange(len(first)), count)
    listed = ~full[run]
    out.view("<u2")[offsets[run[listed]] // 2 + (np.arange(len(docs)) - first[run])[listed]] = docs[listed]
    np.bitwise_or.at(out, offsets[run[~listed]] + docs[~listed] // 8, (1 << docs[~listed] % 8).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes())])


def set_bits(maps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every set bit of some bitmaps, the number of its bitmap and its document."""
    size = pc.binary_length(maps).to_numpy(zero_copy_only=False)
    full = size == BLOCK // 8
    listed = np.frombuffer(b"".join(maps.filter(pa.array(~full)).to_pylist()), "<u2").astype(np.int64)
    bits = np.frombuffer(b"".join(maps.filter(pa.array(full)).to_pylist()), np.uint8).reshape(-1, BLOCK // 8)
    row, doc = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    return np.concatenate([np.repeat(np.flatnonzero(~full), size[~full] // 2), np.flatnonzero(full)[row]]), np.concatenate([listed, doc])


def _postings(block: int, keys: np.ndarray, times: np.ndarray, width: int) -> Iterator[dict]:
    """Bitmaps of all pairs of a block, a plane at a time.

    ``keys`` joins A id, B id and document; ``times`` says how often they are linked.
    """
    order = np.argsort(keys)
    keys, beyond = keys[order], times[order] - 1
    for plane in range(int(beyond.max(initial=0)).bit_length() + 1 if len(keys) else 0):
        held = keys if plane == 0 else keys[(beyond >> (plane - 1)) & 1 == 1]
        owner = held // BLOCK
        pairs = np.unique(owner)
        yield {"block": np.full(len(pairs), block), "a": (pairs // width).astype(np.int32), "b": (pairs % width).astype(np.int32),
               "plane": np.full(len(pairs), plane, np.int32), "docs": bitmaps(owner, held % BLOCK)}


def _encoder(byte_level: str, pieces: bytes, schema: pa.Schema):
    def batch(columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(byte_level, pieces)
        width = len(both.b_bytes)
        block, used, size, keys, times = TaskContext.get().partitionId() << 32, 0, 0, [], []
        for rows in batches:
            text = rows.column(1)
            reach = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(text):
                done = reach[first - 1] if first else 0
                last = min(max(int(np.searchsorted(reach, done + SLICE_BYTES, side="right")), first + 1), first + BLOCK - used, len(text))
                counts, doc, a, b = align(*both.encode(text.slice(first, last - first).to_pylist()), both.a_sizes, both.b_sizes)
                key, n = np.unique((a * width + b) * BLOCK + doc + used, return_counts=True)
                keys.append(key)
                times.append(n)
                yield batch({"row": rows.column(0).slice(first, last - first), "block": np.full(last - first, block), "place": np.arange(used, used + last - first, dtype=np.int32), **counts})
                used, size, first = used + last - first, size + reach[last - 1] - done, last
                if used == BLOCK or size >= BLOCK_BYTES:
                    yield from map(batch, _postings(block, np.concatenate(keys), np.concatenate(times), width))
                    block, used, size, keys, times = block + 1, 0, 0, [], []
        if keys:
            yield from map(batch, _postings(block, np.concatenate(keys), np.concatenate(times), width))

    return run


def encoded(rows: DataFrame, byte_level: str, pieces: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """A stored table with one row per document and one per bitmap (where ``a`` is set).

    ``byte_level`` is the JSON of a byte-level tokenizer, ``pieces`` a piece model.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(rows.sparkSession)
    rows = rows.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = rows.sparkSession.createDataFrame([], _ENCODED.format(row=rows.schema["row"].dataType.simpleString())).schema
    return stored(rows.mapInArrow(_encoder(byte_level, pieces, to_arrow_schema(schema)), schema), "encoded")


def _bitmaps_of(table: DataFrame) -> DataFrame:
    """The bitmaps with ``weight``: the links that a document's bit stands for."""
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    return table.filter(F.col("a").isNotNull()).select("block", "a", "b", "plane", weight.cast("long").alias("weight"), "docs")


def pair_scores(table: DataFrame) -> DataFrame:
    """``a, b, n_documents, n_links, best`` for every pair that is linked anywhere.

    ``best`` marks the pairs with the most links of their B token, ties included.
    """
    size = F.octet_length("docs")
    bits = F.when(size == BLOCK // 8, F.bitmap_count("docs")).otherwise((size / 2).cast("long"))
    counts = _bitmaps_of(table).groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, bits)).alias("n_documents"), F.sum(F.col("weight") * bits).alias("n_links"))
    # A B token has at most as many pairs as A has tokens.
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def _returned(table: pa.Table) -> pa.Table:
    """Scores of all bitmaps of one block, added up for each of its documents."""
    table = table.combine_chunks()
    owner, doc = set_bits(table["docs"].combine_chunks())
    weight, score, best = (table[c].to_numpy()[owner] for c in ("weight", "n_links", "best"))
    total, n_best = np.zeros((2, BLOCK), np.int64)
    np.add.at(total, doc, weight * score)
    np.add.at(n_best, doc, weight * best)
    held = np.unique(doc)
    return pa.table({"block": np.full(len(held), table["block"][0].as_py()), "place": held.astype(np.int32), "n_best": n_best[held], "count_sum": total[held]})


def aligned(table: DataFrame) -> DataFrame:
    """One row per document of an ``encoded`` table: the kept columns and its counts.

    ``n_best`` counts the links whose pair is a best one, ``count_sum`` adds up the scores
    of all links. A document without tokens has zeros and no hash.
    """
    scores = stored(pair_scores(table), "pair_scores").select("a", "b", "n_links", F.col("best").cast("int").alias("best"))
    copies = scores.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    found = _bitmaps_of(table).withColumn("_copy", F.pmod(F.xxhash64("block"), F.lit(COPIES)).cast("int")).join(copies.hint("merge"), ["a", "b", "_copy"])
    found = found.select("block", "docs", "weight", "n_links", "best").groupBy("block").applyInArrow(_returned, "block long, place int, n_best long, count_sum long")
    docs = table.filter(F.col("a").isNull()).select("row", "block", "place", *COUNTS, "groups_sha256")
    return docs.join(found, ["block", "place"], "left").select(
        "row.*", *COUNTS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in every document.

    ``tokenizers`` is the folder of the model files, by default the one that TOKENIZER_DIR
    names. Only Spark's driver reads them.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as b:
        table = encoded(spark.read.parquet(f"{folder}/documents.parquet"), a.read(), b.read(), ["doc_id"])
    return aligned(table)
