"""Toxicity scores, importance resampling and the filter audit, on made-up documents."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import filter_audit, importance, toxicity

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _draw(docs, target, max_run, buckets, percent, min_words):
    """Weight, score and rank of every document, by the definition."""

    def features(text):
        words = PLAIN.findall(_lower(text))
        runs = [" ".join(words[k : k + n]) for n in range(1, max_run + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    source, wanted = collections.Counter(), collections.Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    n, m = source.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in range(buckets)]
    rows, pool = {}, []
    for i, text in docs:
        n_words, found = features(text)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = (len(found), weight, score)
        if n_words >= min_words:
            pool.append((-score, i))
    ranks = {i: k for k, (_, i) in enumerate(sorted(pool)[: len(pool) * percent // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("max_run,percent", [(1, 10), (2, 50), (1, 100)])
def test_drawn_documents_equal_a_sort_of_all(spark, max_run, percent):
    rng = random.Random(max_run)
    words = ["Grain", "ship", "éclair", "漢字", "it's", "x_y", "42", "--", "crane", "\x00", "north"]
    rows = [(i * 7 - 40, " ".join(rng.choices(words, k=rng.choice((0, 3, 19, 25, 60, 300))))) for i in range(150)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "w" * 70000 + " ship" * 30)]
    target = ["Ship and crane, 42", None, "", "éclair"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, _rank string")
    drawn = importance.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), max_run=max_run, buckets=97, percent=percent, min_words=20
    )
    assert drawn.columns == ["doc_id", "text", "_importance", "_rank"]
    got = {r.doc_id: (r._importance.n_features, r._importance.weight, r._importance.score, r._rank) for r in drawn.collect()}
    assert got == _draw(rows, target, max_run, 97, percent, 20)


def test_tied_and_repeated_rows_are_drawn_by_id(spark):
    rows = spark.createDataFrame([(s, i) for s in (5, 5, 9, 1) for i in (3, 1, 2)], "score long, id long")
    assert importance.greatest_with(rows, F.col("score"), 3) == 9 and importance.greatest_with(rows, F.col("score"), 4) == 5
    assert importance.greatest_with(rows, F.col("score"), 12) == 1 and importance.greatest_with(rows, F.col("score"), 13) is None
    text = "made up words of one text " * 5
    docs = spark.createDataFrame([(8, text)] * 7 + [(None, text), (9, None)], "doc_id long, text string")
    drawn = importance.resample(docs, docs.select("text"), percent=50).collect()
    assert sorted(r._rank for r in drawn if r._rank) == [1, 2, 3] and len(drawn) == 9
    assert all(r.doc_id == 8 for r in drawn if r._rank)


def _audit(rows, labels):
    """Every count of the audit, by applying the filters one after the other."""

    def fails(i, text):
        words = WORD.findall(text)
        copies = any(other == text and k < i for k, _, other in rows)
        marks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, copies)
        return {c for c, m in zip("ABCDE", marks) if m}

    failed = {i: fails(i, text) for i, _, text in rows}
    out, shapley = {}, collections.Counter()
    for part in {p for _, p, _ in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = [i for i, p, _ in rows if p == part], []
            for step, c in enumerate(order, 1):
                lost = [i for i in left if c in failed[i]]
                left = [i for i in left if c not in failed[i]]
                alone = sum(failed[i] == {c} for i, p, _ in rows if p == part)
                out[part, order, step] = [len(left), len(lost), sum(c in failed[i] for i in gone), alone,
                                          *(sum(labels.get(i, (0, 0))[k] for i in lost) for k in (0, 1))]
                gone += lost
                shapley[part, c] += len(lost)
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(2)
    texts = ["", "", "Ab " * 250, "one two", "one two"]
    for k in range(60):
        words = [f"w{rng.randrange(rng.choice((20, 2000)))}é" for _ in range(rng.choice((5, 199, 200, 400)))]
        words += [w for w in ("#", "LOUD" * 20) if rng.random() < 0.3]
        texts.append(" ".join(words))
    texts += texts[10:20]
    rows = [(i, rng.choice(("en", "de", "")), t) for i, t in enumerate(texts)]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(i, p or None, t or None) for i, p, t in rows], "doc_id long, lang string, text string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, good int, toxic int")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/audit-test-{os.getpid()}"
    failures = filter_audit.document_failures(docs, folder).join(marks, "doc_id", "left")
    audit = filter_audit.audit_filters(
        failures, F.coalesce("lang", F.lit("")), {c: F.col(f"_failed.{c}") for c in "ABCDE"}, {"good": F.col("good") == 1, "toxic": F.col("toxic") == 1}
    )
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good", "toxic", "shapley"))
           for r in audit.collect()}
    assert got == _audit(rows, labels) and len(got) == 3 * 600


def test_neighbour_swaps_visit_every_order_once():
    for n in range(1, 7):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in filter_audit.neighbour_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + sum(1 for _ in filter_audit.neighbour_swaps(n))


def test_toxic_words_are_learned_from_labels(spark):
    # Made-up insults among made-up words.
    rng, parts = random.Random(6), "th er on an re he in ed nd ha at en es or nt ea ti st le is ou sh ing ly".split()

    def text(toxic, n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
        for _ in range(max(3, n // 30) if toxic else 0):
            words[rng.randrange(n)] = rng.choice(("blockhead", "numbskull", "dunderpate"))
        return " ".join(words)

    made = [(toxic, text(toxic, rng.choice((60, 150, 600)))) for toxic in [1, 0, 0, 0] * 200]
    model = toxicity.fit([t for x, t in made[:600] if x], [t for x, t in made[:600] if not x])
    docs = spark.createDataFrame([*made[600:], (2, None), (2, ""), (2, "z" * 200000)], "toxic int, text string")
    got = toxicity.score_toxicity(docs, model).collect()
    assert all(0 <= r._toxicity.score <= 1 for r in got) and len(got) == 203
    right = [(r._toxicity.score >= 0.5) == (r.toxic == 1) for r in got if r.toxic < 2]
    assert np.mean(right) > 0.95
    assert [r._toxicity.n_windows for r in got if r.toxic == 2][:2] == [0, 0]


def test_scores_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    ahead = np.mean([np.mean([t > c for c in clean]) + np.mean([t == c for c in clean]) / 2 for t in toxic])
    assert ahead > 0.93
    assert np.mean([s >= 0.5 for s in toxic]) > 0.7 and np.mean([s >= 0.5 for s in clean]) < 0.025


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert importance.resample(docs, docs).count() == 0
    model = toxicity.fit(*toxicity.labelled_sample(docs, labels, F.lit(True)))
    assert toxicity.score_toxicity(docs, model).count() == 0
    one = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert toxicity.score_toxicity(one, model).first()._toxicity.score < 0.01
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/audit-empty-{os.getpid()}"
    failures = filter_audit.document_failures(docs, folder)
    assert filter_audit.audit_filters(failures, F.col("lang"), {"A": F.col("_failed.A")}, {}).count() == 0
