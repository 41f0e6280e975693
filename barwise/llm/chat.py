"""Conversations as single training strings, with typed content parts and a loss mask.

Each turn is ``<|turn|>role<|text|>content<|end|>``. A visitor over the parts of
a turn writes texts as they are and puts a placeholder in the place of
each image, audio clip or document, recording what it stands for and how many
tokens it will take. Control strings inside texts are escaped, so that the
output can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What a model may take for control in a text, by its first sign.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ENTITY = {"<": "&lt;", "[": "&#91;"}
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
PARTS = "array<struct<kind string, text string, ref string, units long>>"


def escape(text: Column) -> Column:
    """Break up control strings; ``&`` is escaped first, so that every text can be told from an escaped one."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(_ENTITY[control[0]] + control[1:]))
    # A last sign could become a control string together with the next part.
    return F.regexp_replace(text, r"<\z", _ENTITY["<"])


def unescape(text: Column) -> Column:
    for sign, entity in _ENTITY.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def _joined_texts(parts: Column) -> Column:
    """The parts with neighbouring texts as one, so that no control string can form across them."""
    known = F.transform(F.filter(parts, lambda p: p["kind"].isin("text", *UNIT_TOKENS)), lambda p: F.struct(
        p["kind"].alias("kind"), F.when(p["kind"] == "text", F.coalesce(p["text"], F.lit(""))).alias("text")))

    def add(found: Column, part: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        longer = F.struct(part["kind"].alias("kind"), F.concat(last["text"], part["text"]).alias("text"))
        # Null texts mark attachments, which stay apart.
        return F.when(longer["text"].isNotNull(), F.concat(F.slice(found, 1, F.size(found) - 1), F.array(longer))).otherwise(F.concat(found, F.array(part)))

    none = F.array().cast("array<struct<kind string, text string>>")
    return F.when(F.size(parts) > 1, F.aggregate(known, none, add)).otherwise(known)


def _visit(parts: Column) -> Column:
    """Text of a turn's parts in order; attachments give ``<|kind|>``. Null texts and unknown kinds are empty."""
    def part(p: Column) -> Column:
        placeholder = F.when(p["kind"].isin(*UNIT_TOKENS), F.concat(F.lit("<|"), p["kind"], F.lit("|>"))).otherwise("")
        return F.when(p["kind"] == "text", escape(p["text"])).otherwise(placeholder)
    return F.array_join(F.transform(_joined_texts(F.coalesce(parts, F.array().cast(PARTS))), part), "")


def _attachments(parts: Column) -> Column:
    """Reference and expanded token count of each attachment, in the order of the placeholders."""
    tokens = lambda p: F.coalesce(*[F.when(p["kind"] == k, F.coalesce(p["units"], F.lit(1)) * n) for k, n in UNIT_TOKENS.items()])
    return F.transform(F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: p["kind"].isin(*UNIT_TOKENS)),
                       lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), tokens(p).alias("tokens")))


def text_parts(text: Column) -> Column:
    """A turn of text alone as parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("units")))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_spans, attachments, attachment_tokens.

    ``turns`` has conv_id, turn, role and ``parts`` (see ``PARTS``). Rows go by
    turn, then role and content, so that ties and repeated rows, which all
    stay, have one order; null turns come first, a null role is empty.
    ``loss_spans`` are (start, length) in characters of the contents of
    ``learned_role``. An empty table gives no rows.
    """
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), _visit(F.col("parts")).alias("content"),
                        _attachments(F.col("parts")).alias("attachments"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = rows.withColumn("line", F.concat(head, "content", F.lit(END))).withColumn("size", F.length("line"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    ahead = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("stop", F.sum("size").over(ahead))
    span = F.struct((F.col("stop") - F.length(F.lit(END)) - F.length("content")).alias("start"), F.length("content").cast("long").alias("length"))
    ordered = lambda value: F.array_sort(F.collect_list(F.struct("place", value)))
    found = rows.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), ordered(F.col("line").alias("v")).alias("lines"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_spans"),
        ordered(F.col("attachments").alias("v")).alias("found"))
    attachments = F.flatten(F.transform("found", lambda f: f["v"]))
    return found.select(
        "conv_id", "n_turns", F.array_join(F.transform("lines", lambda x: x["v"]), "").alias("formatted"), "loss_spans",
        attachments.alias("attachments"), F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), unescaped."""
    def turn(line: Column) -> Column:
        at = F.instr(line, TEXT)
        return F.struct(unescape(F.substring(line, F.lit(1), at - 1)).alias("role"),
                        unescape(F.substring(line, at + len(TEXT), F.length(line) - at - len(TEXT) - len(END) + 1)).alias("text"))
    return F.transform(F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, 2_000_000_000), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, taken from what can be read back from them."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return formatted.select("conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", digest(F.col("turns")).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"), "formatted_chars")
