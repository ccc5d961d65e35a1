"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are the context, and only its text is trained on. All examples of a
conversation are prefixes of one formatted text. They are written out whole, so a
conversation of n turns takes up to n * n / 2 turns of text before compression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import run_folder

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that no control string can occur; one more where some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    # A backslash pair is one backslash, and a backslash with an n a line break.
    parts = F.transform(F.split(role, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def format_turns(turns: DataFrame) -> DataFrame:
    """One segment for each row of ``turns`` (conv_id, turn, role, text).

    ``segment`` is the formatted turn and ``turn_no`` its position. It begins
    at character ``start`` of the conversation's formatted text. Where ``loss_start`` is not
    null the segment is the target of an example: the example is the
    conversation's text up to the segment's end, and its loss mask covers the
    characters from ``loss_start`` to ``loss_end``. A null role or text is
    empty. Turns with equal numbers go by role, then text, and repeated rows
    stay repeated. Rows without a conv_id form one conversation. Other columns are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    parts = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    parts = parts.withColumn("segment", F.concat("head", "body", F.lit(f"{END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.char_length("segment").cast("long")
    before = F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - length
    placed = parts.select("*", F.row_number().over(order).alias("turn_no"), before.alias("start"))
    loss_start = F.when(F.col("role") == TARGET_ROLE, F.col("start") + F.char_length("head"))
    return placed.select(
        "conv_id", "turn_no", "segment", "start", loss_start.alias("loss_start"),
        (loss_start + F.char_length("body")).alias("loss_end"),
    )


def examples(segments: DataFrame, rest: bool = False) -> DataFrame:
    """The examples written out: conv_id, turn_no of the target, text, loss_start, loss_end, new_from.

    Contexts are repeated in every later example, so the text grows with the square of a conversation's turns.
    What comes before character ``new_from`` also stands in the conversation's previous example. With
    ``rest``, turns after the last target get a row as well, which has no loss mask.
    """
    order = Window.partitionBy("conv_id").orderBy("turn_no")
    end = F.when(F.col("loss_start").isNotNull(), F.col("start") + F.char_length("segment"))
    new_from = F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = segments.select(
        "conv_id", "turn_no", F.collect_list("segment").over(order).alias("segments"), "loss_start", "loss_end",
        new_from.alias("new_from"), F.lead("turn_no").over(order).isNull().alias("is_last"),
    )
    wanted = F.col("loss_start").isNotNull() | (F.col("is_last") & F.lit(rest))
    text = F.array_join("segments", "").alias("text")
    return rows.where(wanted).select("conv_id", "turn_no", text, "loss_start", "loss_end", "new_from")


def read_examples(written: DataFrame) -> DataFrame:
    """The segments that :func:`examples` was given, each taken from the first example that holds it.

    ``start`` is null for turns that aren't the last of their example.
    """
    new = F.substring("text", F.col("new_from").cast("int") + 1, F.char_length("text"))
    # Control strings inside texts are escaped, so only turns begin like this.
    turns = F.slice(F.split(new, r"<\|im_start\|>"), 2, 1 << 30)
    size = F.char_length("text").cast("long").alias("size")
    parts = written.select("conv_id", "turn_no", "loss_start", "loss_end", size, turns.alias("turns"))
    parts = parts.select("*", F.size("turns").alias("n"), F.posexplode("turns").alias("i", "turn")).drop("turns")
    segment, is_target = F.concat(F.lit(START), "turn"), F.col("i") == F.col("n") - 1
    return parts.select(
        "conv_id", (F.col("turn_no") - F.col("n") + 1 + F.col("i")).alias("turn_no"), segment.alias("segment"),
        F.when(is_target, F.col("size") - F.char_length(segment)).alias("start"),
        *(F.when(is_target, F.col(c)).alias(c) for c in ("loss_start", "loss_end")),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows come by conversation and turn; a conversation may span any number of batches.
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, state = object(), None
    for batch in batches:
        done = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss", "example_chars"))
        for conv, role, text, loss, chars in zip(*columns):
            if state is None or conv != now:
                if state:
                    done.append((now, state))
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            if loss is not None:
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += chars
        if done:
            yield _digest_rows(done, names, batch.schema.field("conv_id").type)
        kind = batch.schema.field("conv_id").type
    if state:
        yield _digest_rows([(now, state)], names, kind)


def _digest_rows(done: list, names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    convs = pa.array([c for c, _ in done], kind)
    columns = zip(*((s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4]) for _, s in done))
    return pa.RecordBatch.from_arrays([convs, *(pa.array(c) for c in columns)], names=names)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read segments back into turns and trained text, and digest both for each conversation.

    ``formatted_chars`` is the length of all of a conversation's examples
    together. The digests run over the turns in order, so a conversation is
    read as a stream: memory doesn't depend on its length.
    """
    body = F.substring(F.col("segment"), F.lit(len(START) + 1), F.char_length("segment") - len(START + END) - 1)
    role_end = F.instr(body, "\n")
    loss = F.substring(F.col("segment"), F.expr("CAST(loss_start - start AS INT) + 1"), F.expr("CAST(loss_end - loss_start AS INT)"))
    turns = segments.select(
        "conv_id", "turn_no",
        _unescape_role(F.substring(body, F.lit(1), role_end - 1)).alias("role"),
        unescape(F.substring(body, role_end + 1, F.char_length(body))).alias("text"),
        unescape(loss).alias("loss"),
        (F.col("start") + F.char_length("segment")).alias("example_chars"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )])
    return ordered.mapInArrow(_digests, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write the training examples of ``turns``, read them back and digest every conversation."""
    spark, path = turns.sparkSession, run_folder(turns.sparkSession, "chat")
    # Neighbouring examples share their contexts, which zstd stores about once.
    examples(format_turns(turns), rest=True).write.option("compression", "zstd").parquet(path)
    return conversation_digests(read_examples(spark.read.parquet(path)))
