"""The corpus pipeline on made-up documents with repeated rows, missing ids and an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetlens.llm import bpe, jaccard

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def _prose(rng, n):
    parts = "th er on an re he in ed nd ha at en es or nt ea ti st le is ou sh ing ly tion ble".split()
    words = [rng.choice(("the", "of", "and", "to", "as")) if rng.random() < 0.25 else "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n)]
    return " ".join(words)


def test_one_row_of_each_family_stays(spark):
    rng = random.Random(1)
    one, two = _prose(rng, 80), _prose(rng, 80)
    rows = [(1, one), (1, one), (None, one), (3, one), (None, two), (None, two + " end"), (4, None), (None, "")]
    kept = jaccard.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), (r.text or "")[:5]) for r in kept) == sorted([("1", one[:5]), ("None", two[:5]), ("4", ""), ("None", "")])


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_on_odd_rows(spark, tmp_path, empty):
    rng = random.Random(2)
    texts = [_prose(rng, rng.choice((60, 200, 400))) for _ in range(12)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[3], None, None, None), (20, None, "en", None, 0), (21, "", None, "s0", 0), (22, "x " * 400, "en", "s1", 800)]
    spark.createDataFrame([] if empty else rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ranks = bpe.read_ranks()
    table = bpe.token_table(ranks)
    decoded = [b"".join(table[i] for i in r.ids).decode() for r in out]
    # The mix may take a document twice, or leave one out where its source has more than its share.
    assert not set(decoded) - set(texts) and (empty or len(set(decoded)) > 8)
    assert all(decoded.count(t) <= 2 for t in set(decoded))
    assert all(r.n_tokens == len(r.ids) for r in out)
