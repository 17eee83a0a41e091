"""Small tables with odd rows: nulls, empty and repeated texts, ties and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridplane.llm import (
    decontaminate, edit_fingerprint, language, line_dedup, mixing, near_duplicates, personal_data, quality, sharding, toxicity,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "se", "ti") for b in ("dor", "fen", "gal", "hus", "jin", "kel", "mop", "nur")]
DOCS = "doc_id long, text string, lang string, source string, id long"


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1, 80)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[40], "other", 1)), (4, None), (5, ""), (6, "short text"), (7, "SHORT text"),
            (8, sentence(2, 80)), (9, sentence(3, 20000)), (10, "12 345 !!"), (None, sentence(4, 30))]
    return spark.createDataFrame([(k, t, "en" if k != 8 else None, None if k == 6 else "web", 7) for k, t in rows], DOCS).cache()


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(docs).collect()}
    assert got[1] == (76, 1) and got[2] == (76, 1) and got[3][1] == 1
    assert got[4] == (0, 4) and got[5] == (0, 5) and got[6] == (1, 6) and got[7] == (1, 6)
    assert got[8][1] == 8 and got[None] == (26, None) and len(got) == 11


def test_a_large_group_of_near_copies_keeps_all_links(spark):
    words = sentence(5, 60).split()
    texts = []
    for i in range(120):
        changed = list(words)
        for k in random.Random(i).sample(range(60), i % 5):
            changed[k] = f"new{i}x{k}"
        texts.append(" ".join(changed))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(56)} for t in texts]
    group = list(range(120))
    for i in range(120):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.similar_groups(rows).collect()} == dict(enumerate(group))


def test_quotations(spark, docs):
    items = spark.createDataFrame([(1, sentence(2, 80)[:200].rsplit(" ", 1)[0]), (2, None), (3, "short text"), (4, sentence(99, 30))], "item_id long, text string")
    got = {r.doc_id: [(q.item_id, q.similarity) for q in r.quotes] for r in decontaminate.quotations(docs, items).collect()}
    assert got[8] == [(1, 1.0)] and got[6] == got[7] == [(3, 1.0)]
    assert not any(v for k, v in got.items() if k not in (6, 7, 8))


def test_quotation_of_all_but_the_last_word_of_an_item(spark):
    item = sentence(21, 40)
    items = spark.createDataFrame([(1, item), (2, sentence(22, 40))], "item_id long, text string")
    texts = [item.rsplit(" ", 1)[0], " ".join(item.split()[:20]), sentence(23, 39)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(q.item_id, q.first_word, q.last_word, round(q.similarity, 2)) for q in r.quotes] for r in decontaminate.quotations(rows, items).collect()}
    assert got == {0: [(1, 0, 39, 0.97)], 1: [], 2: []}


def test_quotations_cut_at_either_end_are_all_found(spark):
    def runs(words: list[str]) -> set[tuple]:
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    items = {i: sentence(1000 + i, 60 if i % 2 else 120).split() for i in range(200)}
    rows, wanted = [], set()
    for i, item in items.items():
        cut = len(item) // 10
        quote = item[:-cut] if i % 4 < 2 else item[cut:]
        text = sentence(2000 + i, 40).split() + quote + sentence(3000 + i, 40).split()
        rows.append((i, " ".join(text)))
        windows = (runs(text[k: k + len(item)]) for k in range(len(text) - len(item) + 1))
        if max(len(w & runs(item)) / len(w | runs(item)) for w in windows) >= decontaminate.SIMILARITY:
            wanted.add((i, i))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = decontaminate.quotations(spark.createDataFrame(rows, "doc_id long, text string"), table)
    assert len(wanted) > 150 and {(r.doc_id, q.item_id) for r in found.collect() for q in r.quotes} == wanted


def test_personal_data(spark):
    # Made up for the test: reserved domains and a well-known invalid-for-use card number.
    text = "é ann@mail.example.com, 10.0.0.300 10.0.0.3, 4111 1111 1111 1111, +1 (555) 010-9999, 4111 1111 1111 1112"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    found = rows.select(personal_data.listed(personal_data.personal_data(F.col("t"))).alias("s"), personal_data.redact(F.col("t"), personal_data.personal_data(F.col("t"))).alias("r")).collect()
    kinds = [s.split(":")[0] for s in found[0].s.split(",")]
    assert kinds == ["email", "ip", "card", "phone"]
    assert found[0].s.startswith("email:2:22") and "<email>" in found[0].r and found[1].s == found[2].s == "" and found[1].r is None


def test_words_that_reveal_an_entity(spark):
    # Made up for the test.
    named = [(i, f"quixotic {sentence(i, 12)} bob@mail.example.com") for i in range(5)]
    other = [(i, sentence(i, 12)) for i in range(5, 60)]
    rows = spark.createDataFrame(named + other, "doc_id long, text string")
    spans = {r.doc_id: [s.value for s in r.spans] for r in personal_data.sensitive_spans(rows, ["doc_id"]).collect()}
    assert all("quixotic" in spans[i] for i in range(5)) and not any(spans[i] for i in range(5, 60))


def test_words_that_reveal_an_entity_named_once(spark):
    # Made up for the test.
    rows = [(0, f"quixotic {sentence(0, 12)} bob@mail.example.com")] + [(i, sentence(i, 12)) for i in range(1, 200)]
    found = personal_data.sensitive_spans(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    spans = {r.doc_id: [s.value for s in r.spans] for r in found.collect()}
    assert spans[0] == ["quixotic", "bob@mail.example.com"] and not any(spans[i] for i in range(1, 200))


def test_names_beside_an_address_that_holds_them(spark):
    # Made up for the test.
    rows = [(0, f"Anna Smith {sentence(0, 12)} anna.smith@mail.example.com Kim")] + [(i, sentence(i, 12)) for i in range(1, 200)]
    found = personal_data.sensitive_spans(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    spans = {r.doc_id: [s.value for s in r.spans] for r in found.collect()}
    assert spans[0] == ["Anna", "Smith", "anna.smith@mail.example.com", "Kim"]


def test_repeated_lines(spark):
    rows = spark.createDataFrame([(1, "a\nb\nc\nd\ne"), (2, "x\n b\n\nc\nd\ne\ny"), (3, "b\nc"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert got == {1: ("a\nb\nc\nd\ne", 0), 2: ("x\n\ny", 4), 3: ("b\nc", 0), 4: (None, 0), 5: ("", 0)}


def test_repeated_passages_within_a_line_and_short_copies(spark):
    passage = " ".join(sentence(i, 12).capitalize() + "." for i in range(4))
    own = [sentence(i, 12).capitalize() + "." for i in (10, 11)]
    short = sentence(12, 60)
    rows = spark.createDataFrame([(1, passage), (2, f"{own[0]} {passage} {own[1]}\nend"), (3, short), (4, short), (5, f"{own[0]}\n{short}")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert got == {1: (passage, 0), 2: (f"{own[0]} {own[1]}\nend", 1), 3: (short, 0), 4: ("", 1), 5: (f"{own[0]}\n{short}", 0)}


def test_shards_are_even_and_move_little(docs):
    size = [random.Random(i).randint(1, 1000) for i in range(sharding.SLOTS)]
    first = sharding.first_map(8)
    new = sharding.rebalanced(first, size, 8)
    load = [sum(s for s, m in zip(size, new) if m == k) for k in range(8)]
    assert max(load) - min(load) <= 10 and sum(a != b for a, b in zip(first, new)) < 400
    grown = sharding.rebalanced(new, size, 9)
    assert {b for a, b in zip(new, grown) if a != b} >= {8}
    assert sharding.in_shards(docs, ["doc_id"], new).filter(F.col("shard").isNull()).count() == 0


def test_fingerprints_follow_edits():
    text = sentence(7, 400)
    prints = edit_fingerprint.fingerprints([text, text[3:], text.replace("kador", "x"), sentence(8, 400), "", text])
    near = edit_fingerprint.likeness([prints[0]] * 6, prints)
    assert near[0] == near[5] == 1 and near[1] > 0.4 and near[2] > near[3] and near[3] < 0.2 and near[4] == 0


def test_similar_texts_meet_in_buckets_of_unrelated_ones(spark, monkeypatch):
    # With one place a band, nearly every bucket has unrelated texts of lower keys.
    monkeypatch.setattr(edit_fingerprint, "BAND_PLACES", 1)
    monkeypatch.setattr(edit_fingerprint, "BLOCK", 7)
    texts = [sentence(i, 60) for i in range(60)]
    texts += [t + " end" for t in texts[30:]]
    prints = edit_fingerprint.fingerprints(texts)
    wanted = {i for i in range(90) if (edit_fingerprint.likeness([prints[i]] * i, prints[:i]) >= 0.7).any()}
    found = edit_fingerprint.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(wanted) >= 25 and {r.doc_id for r in found} == wanted


@pytest.mark.parametrize("range_rows", [2, 7, 1000])
def test_every_row_meets_the_next_one(spark, range_rows):
    keys = [*range(40), 12, 12, 39, None, None, None]
    rows = [(k, f"{k} {i}") for i, k in enumerate(keys)]
    parts = edit_fingerprint.with_next(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", range_rows)
    found = parts.collect()
    after = {a.t: b.t for a, b in zip(found, found[1:]) if a.p == b.p and not a.guest}
    chain = [next(r.t for r in found if r.t == "38 38")]
    while len(chain) <= len(rows):
        chain.append(after[chain[-1]])
    assert chain[0] == chain[-1] and len(after) == len(set(chain)) == len(rows)
    order = [t.split()[0] for t in chain[:-1]]
    assert order == [str(k) for k in sorted((k for k in keys if k is not None and k < 39), reverse=True)] + ["None"] * 3 + ["39"] * 2


def test_rows_meet_the_next_one_across_many_ranges(spark):
    docs = spark.range(1400).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = edit_fingerprint.with_next(docs, "doc_id", "text", 2).collect()
    after = {a.k: b.k for a, b in zip(found, found[1:]) if a.p == b.p and not a.guest}
    assert len({r.p for r in found}) > 600
    assert after == {k: (k - 1) % 1400 for k in range(1400)}


def test_bands_find_similar_texts(spark):
    rng = random.Random(31)
    texts = [sentence(i, 120) for i in range(150)]
    for i in range(150):
        words = texts[i].split()
        for at in rng.sample(range(120), rng.randint(1, 12)):
            words[at] = rng.choice(WORDS)
        texts.append(" ".join(words))
    prints = edit_fingerprint.fingerprints(texts)
    wanted = {i for i in range(300) if (edit_fingerprint.likeness([prints[i]] * i, prints[:i]) >= 0.7).any()}
    found = {r.doc_id for r in edit_fingerprint.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(wanted) > 50 and found <= wanted and len(found) >= 0.9 * len(wanted)


def test_raking_meets_its_targets():
    import numpy as np

    tokens, rows, columns = np.array([10.0, 20, 30, 40]), np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    out = mixing.rake(tokens, [rows, columns], [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose(np.bincount(rows, out), [0.5, 0.5]) and np.allclose(np.bincount(columns, out), [0.3, 0.7])


def test_mix_repeats_documents_of_a_small_source(spark):
    rows = [(i, sentence(i, 30), "en", "small" if i < 20 else "large") for i in range(900)]
    mix = corpus_pipeline.balanced_mix(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    size = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    target = 20 ** 0.7 / (20 ** 0.7 + 880 ** 0.7)
    assert abs(size["small"] / sum(size.values()) - target) < 0.2 * target


def test_mix_and_language_keep_odd_rows(docs):
    assert mixing.mixed(docs).count() == 11
    guess = {r.doc_id: r.p for r in docs.select("doc_id", language.predict(F.col("text"), language.fit(docs)).alias("p")).collect()}
    assert guess[4].lang == guess[5].lang == guess[10].lang == "und" and guess[1].lang == "en"


@pytest.mark.parametrize("query, column, label, least", [(quality.document_quality, "predicted", "quality", 0.95), (toxicity.document_toxicity, "toxic", "toxic", 0.9)])
def test_held_out_accuracy(spark, mid_dir, query, column, label, least):
    found = query(spark, mid_dir).filter("held_out").select("doc_id", F.col(column).cast("int").alias("p"))
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", F.col(label).alias("l"))
    assert found.join(labels, "doc_id").agg(F.avg((F.col("p") == F.col("l")).cast("double"))).first()[0] >= least


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.similar_groups(none).count() == 0
    assert language.fit(none) is None and mixing.mixed(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert personal_data.sensitive_spans(none, ["doc_id"]).count() == 0
