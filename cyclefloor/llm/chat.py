"""Chat transcripts as training text: a reversible template and the mask of what is learned.

A conversation is written as one string. Each turn is

    <|turn|>ROLE
    <|text|>TEXT
    <|end|>

A control string inside a role or text gets a backslash before it, and so does one that already has
backslashes. Reading takes one backslash away. Texts without conflicts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "\n<|text|>", "\n<|end|>\n"
CONTROL = r"<\|(?:turn|text|end)\|>"
TEXT_SPLIT, END_SPLIT = r"\n<\|text\|>", r"\n<\|end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{CONTROL})", "$1")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, by splitting at its control strings."""
    pieces = F.split(formatted, END_SPLIT)

    def turn(piece: Column) -> Column:
        fields = F.split(piece, TEXT_SPLIT, 2)
        return F.struct(
            unescape(F.substring(F.get(fields, F.lit(0)), len(TURN) + 1, 2**31 - 1)).alias("role"),
            unescape(F.coalesce(F.get(fields, F.lit(1)), F.lit(""))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format each conversation of ``turns`` (conv_id, turn, role, text) and prove that it reads back.

    Returns one row for each conv_id: formatted; turns, as parsed from it; and loss_spans, the start
    and length within ``formatted`` of each text of ``learned_role``, in code points.

    A turn is first written as it is and parsed again. If that does not give the same turn, its role and
    text are escaped. The whole string is then parsed, and a conversation that differed from its
    source would stop the job. A null role or text is empty. Rows are ordered by turn, a null turn
    first, and rows of one turn by role and text; repeated rows are kept. A conversation is one output
    row, so all its turns meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = render_turn(role, text)
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    written = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .select("*", (parse(plain) == source).alias("clean"))
        .select(
            "*",
            F.when(F.col("clean"), F.col("role")).otherwise(escape(F.col("role"))).alias("safe_role"),
            F.when(F.col("clean"), F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"),
        )
        .select("*", render_turn(F.col("safe_role"), F.col("safe_text")).alias("rendered"))
        .select(
            "*",
            F.row_number().over(order).alias("n"),
            F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        )
    )
    start = F.coalesce("before", F.lit(0)) + len(TURN) + F.length("safe_role") + len(TEXT)
    row = F.struct(
        "n", "rendered", "role", "text", start.alias("start"), F.length("safe_text").cast("long").alias("length")
    )
    gathered = written.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    read = gathered.select(
        "conv_id", "rows", F.array_join(F.transform("rows", lambda r: r["rendered"]), "").alias("formatted")
    ).select("*", parse(F.col("formatted")).alias("turns"))
    same = F.col("turns") == F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    learned = F.filter("rows", lambda r: r["role"] == learned_role)
    return read.select(
        "conv_id",
        "formatted",
        F.when(same, F.col("turns"))
        .otherwise(F.raise_error(F.concat(F.lit("does not read back: conversation "), F.col("conv_id").cast("string"))))
        .alias("turns"),
        F.transform(learned, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias(
            "loss_spans"
        ),
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, all taken from the formatted text and its mask."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(
        "loss_spans",
        lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.array_join(masked, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
