"""The manifest against a tree hashed in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridplane.llm import manifest


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and, for every leaf, the digests beside it on the way up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for path, i in zip(paths, at):
            run, own = runs[i // fanout], i % fanout
            path.append(("".join(run[:own]), "".join(run[own + 1:])))
        at = [i // fanout for i in at]
        nodes = [h("".join(run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_equals_a_tree_in_plain_python(spark, fanout):
    sizes = {None: 3, "": 1, "a": 41, "b": 2, "é": 16, "z": 17}
    ids = random.Random(1).sample(range(-500, 500), sum(sizes.values()))
    groups = [g for g, n in sizes.items() for _ in range(n)]
    rows = [(i, g, None if i % 5 == 0 else f"text é {i % 3}") for i, g in zip(ids, groups)]
    rows += [rows[7], (None, "a", "x"), (None, "a", None)]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, subroots, members = [], [], []
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted(((r[0] is not None, r[0] or 0), h("".join(map(value, r))), r[0]) for r in rows if r[1] == group)
        subroot, paths = tree([leaf for _, leaf, _ in leaves], fanout)
        subroots.append(subroot)
        members.append([(i, leaf, path) for (_, leaf, i), path in zip(leaves, paths)])
    root, above = tree(subroots, fanout)
    for subroot, group, rest in zip(subroots, members, above):
        want += [(i, leaf, subroot, root, tuple(path + rest)) for i, leaf, path in group]
    docs = spark.createDataFrame(rows, "id long, lang string, root string").repartition(5)
    found = manifest.manifest(docs, manifest.digest(*[F.col(c) for c in docs.columns]), ["id"], ["lang"], ["id"], fanout)
    got = [(r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    sound = found.filter((manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")) & (manifest.folded(F.sha2("leaf", 256), F.col("path")) != F.col("root")))
    assert sound.count() == len(rows)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "x" * 3_000_000)], "id long, text string")
    leaf = manifest.digest(F.col("text"))
    found = manifest.manifest(docs, leaf, ["id"], ["id"], ["id"]).withColumn("siblings", manifest.path_digest(F.col("path"))).first()
    assert found.leaf == found.subroot == found.root == h("3000000:" + "x" * 3_000_000) and found.siblings == h("")
    assert manifest.manifest(docs.limit(0), leaf, ["id"], ["id"], ["id"]).count() == 0
