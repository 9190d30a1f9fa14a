"""Chat transcripts as training text, with typed content parts, in Spark SQL functions.

A message is a list of parts: text, image, audio or document. Texts are written as they are,
but for control strings, which are escaped reversibly; every attachment leaves a placeholder
and an entry with its reference and the tokens that the model will expand it to. The loss
mask lists where the assistant's own words stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What an attachment expands to: tokens per patch of an image, per second, per page.
PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1_024

PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

# Control strings of common chat templates: "<|...", "<s>", "</s>", "[INST]", "[/INST]".
_CONTROL_END = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, escaped ones too."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL_END}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL_END}", "$1$2$3")


def text_part(text: Column) -> Column:
    """A message content of one text part."""
    fields = [F.lit("text").alias("kind"), text.alias("text")]
    return F.array(F.struct(*fields, *(F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages"))).cast(PART_TYPE))


def _flatten(parts: Column) -> Column:
    """The parts in a row. Texts that follow each other are escaped as one, since a control
    string can begin in one part and end in the next."""
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        longer = state(so_far["done"], F.concat(so_far["text"], F.coalesce(part["text"], F.lit(""))))
        closed = state(F.concat(so_far["done"], escape(so_far["text"]), placeholder), F.lit(""))
        return F.when(part["kind"] == "text", longer).when(part["kind"].isin("image", "audio", "document"), closed).otherwise(so_far)

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda end: F.concat(end["done"], escape(end["text"])))


def _expanded_tokens(part: Column) -> Column:
    image = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    audio = F.ceil(part["seconds"] * TOKENS_PER_SECOND)
    size = F.when(part["kind"] == "image", image).when(part["kind"] == "audio", audio).otherwise(part["pages"] * TOKENS_PER_PAGE)
    return F.coalesce(size, F.lit(0)).cast("long")


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss, attachments) of ``messages(conv_id, turn, role, parts)``.

    ``loss`` holds the 0-based start and the length, in code points, of each assistant text.
    ``attachments`` is in the order of the placeholders. Null roles, texts and parts are
    empty; parts of an unknown kind leave nothing. Turns that repeat a number follow each
    other by role and content. Messages without a conversation id form one conversation.
    Other columns are ignored. A conversation is one text, so one task joins its turns.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    files = F.transform(F.filter(parts, lambda p: p["kind"].isin("image", "audio", "document")), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded_tokens(p).alias("tokens")))
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(ROLE_END))
    rows = messages.select("conv_id", "turn", "role", head.alias("head"), _flatten(parts).alias("body"), files.alias("files"))
    rows = rows.withColumn("line", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length("line")).over(before), F.lit(0)))
    span = F.when((F.col("role") == "assistant") & (F.length("body") > 0), F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct("at", "line", span.alias("span"), "files")))
    joined = rows.groupBy("conv_id").agg(turns.alias("turns"))
    return joined.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss"),
        F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation; placeholders stay in the text."""
    lines = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda line: line != "")
    role = lambda line: F.substring_index(F.substring(line, len(START) + 1, 1 << 30), ROLE_END, 1)
    return F.transform(lines, lambda line: F.struct(unescape(role(line)).alias("role"), unescape(F.substring_index(line, ROLE_END, -1)).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """What stands under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what was read: turns, their hash,
    the length and hash of the text under the loss mask, and the formatted length."""
    read = format_conversations(messages).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss")).alias("loss_text"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
