"""A session for the corpus operators, with a checkpoint folder of its own."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: long and empty texts, nulls, copies, near copies, and a column that operators use inside."""
    import random

    rng = random.Random(4)
    words = ["the", "Harbour", "crane", "lifts", "éclair", "漢字", "it's", "we'll", "42", "...", "off", "on", "grey", "x"]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 60, 200, 400, 1500)]
    texts += [texts[2], texts[3].replace("crane", "ship", 2), texts[1] + "\n" + texts[2], "", None, " \n\t ", "one", "Ab ab " * 300]
    rows = [(i, t, None if i == 4 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
