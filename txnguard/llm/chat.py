r"""Chat conversations as training text, in a grammar that can be read back.

A turn is a record ``### role: text</turn>`` and a newline.  The grammar reads a backslash
as "the next character stands for itself".  Each turn is first rendered as it is and parsed
again.  If the parser does not return the same role and text, its control strings are
escaped (``\`` becomes ``\\``, ``</turn>`` becomes ``<\/turn>``), which the parser undoes.
The finished conversation is parsed once more and must equal its source.

The delimiter cannot appear inside an escaped text, so any text survives the round trip.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>"
_RECORD = r"(?s)^### ([^:\\]*+(?:\\.[^:\\]*+)*+): (.*)$"


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(END), F.lit("<\\/turn>"))


def _record(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(": "), text)


def parse_record(record: Column) -> Column:
    """Role and text of one record, without its delimiter."""
    return F.struct(_unescape(F.regexp_extract(record, _RECORD, 1)).alias("role"),
                    _unescape(F.regexp_extract(record, _RECORD, 2)).alias("text"))


def parse_conversation(formatted: Column) -> Column:
    """Array of (role, text), recovered from formatted text."""
    return F.transform(records(formatted), parse_record)


def records(formatted: Column) -> Column:
    """The records of formatted text; the piece after the last delimiter is empty."""
    pieces = F.split(formatted, f"{END}\n")
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its loss mask ``loss``.

    ``turns`` has the columns conv_id, turn, role and text.  ``loss`` lists the parts that a
    model learns from, the texts of the role ``learn_from``: the number of the record (from
    0), and start and end within it (code points, end exclusive).

    NULL texts and roles count as empty.  Turns with equal or NULL numbers are ordered by
    role and text, repeated rows stay, and rows with a NULL conv_id form one conversation.
    Other columns are ignored.  A conversation is one string, so it is built in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _record(F.col("role"), F.col("text"))
    back = parse_record(plain)
    same = (~F.contains(plain, F.lit(END))) & (back["role"] == F.col("role")) & (back["text"] == F.col("text"))
    safe_role = F.when(same, F.col("role")).otherwise(F.replace(_escape(F.col("role")), F.lit(":"), F.lit("\\:")))
    safe_text = F.when(same, F.col("text")).otherwise(_escape(F.col("text")))
    rows = rows.withColumns({"safe_role": safe_role, "safe_text": safe_text})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    start = F.length("safe_role") + len("### : ")
    rows = rows.select(
        "conv_id", (F.row_number().over(order) - 1).alias("record"), F.struct("role", "text").alias("source"),
        _record(F.col("safe_role"), F.col("safe_text")).alias("rendered"),
        F.when(F.col("role") == learn_from, F.struct(
            start.alias("start"), (start + F.length("safe_text")).alias("end"))).alias("loss"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("record", "source", "rendered", "loss"))).alias("turns"))
    formatted = F.concat(F.array_join(F.transform("turns", lambda t: t["rendered"]), f"{END}\n"), F.lit(f"{END}\n"))
    loss = F.transform(F.filter("turns", lambda t: t["loss"].isNotNull()), lambda t: F.struct(
        t["record"].alias("record"), t["loss"]["start"].alias("start"), t["loss"]["end"].alias("end")))
    done = whole.select("conv_id", F.transform("turns", lambda t: t["source"]).alias("source"),
                        formatted.alias("formatted"), loss.alias("loss"))
    checked = F.when(parse_conversation(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a conversation does not survive the round trip")))
    return done.select("conv_id", checked.alias("formatted"), "loss")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, taken from the formatted text and its loss mask."""
    turn = F.transform(parse_conversation(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    pieces = F.col("records")
    learned = F.array_join(F.transform("loss", lambda s: _unescape(F.substring(
        F.element_at(pieces, s["record"] + 1), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.withColumns({"turns": turn, "records": records(F.col("formatted"))}).withColumn(
        "learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
