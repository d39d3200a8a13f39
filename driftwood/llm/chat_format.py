"""Format conversations as training texts with a loss mask, and read them back.

A turn's content is a list of typed parts: text, images, audio and documents. A
visitor walks the parts in order. Text enters the output as it is; every other
part leaves a numbered placeholder there and an entry in the conversation's
attachment list, with its reference and the number of tokens a model spends on it.

The template::

    <|turn|>user<|says|>What is this?<|part|><|image 1|><|end|>
    <|turn|>assistant<|says|>A boat.<|end|>

Each turn ends with a line break. All of the template's control strings start
with ``<|``. Where a text has ``<`` and ``|`` with any number of backslashes
between, one more backslash is put there, so no text can forge a control string,
all other texts stay as they are, and reading back takes exactly one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>\n"
LEARNT_ROLE = "assistant"
PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# Tokens for a square of 28 x 28 image points, a second of audio and a page of a document.
IMAGE_SIDE, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1500


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string,text:string>>")


def whole_parts(parts: Column) -> Column:
    """Parts with all fields of ``PART_TYPE``, for plain texts."""
    empty = [F.lit(None).cast(t).alias(n) for n, t in
             (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.transform(parts, lambda p: F.struct(p["type"].alias("type"), p["text"].alias("text"), *empty))


def is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def part_tokens(part: Column) -> Column:
    """Tokens that an attachment takes in a model's input: at least one, and one if its size is unknown."""
    def squares(side: str) -> Column:
        return F.ceil(part[side] / IMAGE_SIDE)

    size = (
        F.when(part["type"] == "image", squares("width") * squares("height"))
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS))
        .when(part["type"] == "document", part["pages"].cast("long") * PAGE_TOKENS)
    )
    return F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments``.

    ``turns`` has ``conv_id, turn, role`` and ``parts`` (an array of ``PART_TYPE``)
    or else ``text``; other columns are ignored. Turns follow their number, those
    without one come last; equal numbers follow role and content, and repeated
    rows are repeated turns. A null role or text counts as empty, and rows without
    a ``conv_id`` form one conversation.

    ``loss_spans`` lists (start, length), in characters from 0, of what the
    assistant says: the places a model learns from. ``attachments`` lists
    (number, type, uri, tokens) in the order of their placeholders.
    """
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    else:
        parts = whole_parts(text_parts(F.col("text")))
    said = turns.select(
        "conv_id", F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).alias("said"))
    grouped = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    # Attachments are numbered through the whole conversation.
    attached = F.filter(F.flatten("turns.parts"), lambda p: ~is_text(p))
    numbered = F.transform(attached, lambda p, i: F.struct(
        (i + 1).alias("number"), p["type"].alias("type"), p["uri"].alias("uri"), part_tokens(p).alias("tokens")))
    before = F.transform("turns", lambda t, i: F.size(F.filter(
        F.flatten(F.slice(F.col("turns.parts"), F.lit(1), i)), lambda p: ~is_text(p))))

    def visit(turn: Column, seen: Column) -> Column:
        """The turn's content in the output: escaped texts and placeholders."""
        def one(part: Column, i: Column) -> Column:
            number = seen + F.size(F.filter(F.slice(turn["parts"], F.lit(1), i + 1), lambda p: ~is_text(p)))
            return F.when(is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(
                F.concat(F.lit("<|"), escape(part["type"]), F.lit(" "), number.cast("string"), F.lit("|>")))
        return F.array_join(F.transform(turn["parts"], one), PART)

    pieces = F.transform(F.arrays_zip(F.col("turns").alias("t"), F.col("before").alias("b")), lambda z: F.struct(
        z["t"]["role"].alias("role"), escape(z["t"]["role"]).alias("shown"), visit(z["t"], z["b"]).alias("content")))
    around = len(TURN) + len(SAYS) + len(END)
    start = {"at": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<start:long,length:long>>")}

    def place(state: Column, piece: Column) -> Column:
        """Moves past one turn and notes what the assistant says in it."""
        shown, length = F.length(piece["shown"]), F.length(piece["content"]).cast("long")
        span = F.struct((state["at"] + len(TURN + SAYS) + shown).alias("start"), length.alias("length"))
        return F.struct(
            (state["at"] + around + shown + length).alias("at"),
            F.when(piece["role"] == LEARNT_ROLE, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("pieces", lambda p: F.concat(
        F.lit(TURN), p["shown"], F.lit(SAYS), p["content"], F.lit(END))), "")
    return (
        grouped.withColumn("before", before).withColumn("attachments", numbered)
        .select("conv_id", "attachments", pieces.alias("pieces"))
        .select("conv_id", text.alias("formatted"),
                F.aggregate("pieces", F.struct(*[v.alias(k) for k, v in start.items()]), place)["spans"]
                .alias("loss_spans"), "attachments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay in the text."""
    ended = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(ended, F.lit(1), F.size(ended) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, SAYS, 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))


def learnt_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: counts and checksums of its turns and of the text it teaches."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.array_join(learnt_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("learnt").cast("long").alias("loss_chars"),
             F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
