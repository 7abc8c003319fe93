"""Format conversations into training windows of a limited number of tokens.

Turn tokens are summed along each conversation, and the running sums cut it
into windows of whole turns.  Each later window starts with the system turn and
a little history for context; these repeated turns are left out of the loss.
Everything is a DataFrame expression, so no Python runs on executors.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Where a role or text
holds such a control string itself, or one of another common chat template, a
backslash is put behind its opening bracket; reading takes it off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the opening bracket of a control string.
_CONTROL = r"(?=\|[a-z_]{1,40}\|>|/?s>|/?INST\])"

# Turns of one conversation are cut into stretches of 1024 turn numbers,
# which are formatted apart, so a very long conversation does not need one task.
STRETCH_BITS = 10


def escaped(text: Column) -> Column:
    """``text`` without control strings; :func:`unescaped` restores it."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def token_count(text: Column) -> Column:
    """Words and single marks in ``text``, the measure of the window budget."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("bigint")


def _stretched(turns: DataFrame, history_turns: int) -> DataFrame:
    """Each turn in its stretch, with copies where a later stretch needs it for context."""
    own = turns.withColumns({"stretch": F.shiftright("turn", STRETCH_BITS), "own": F.lit(True)})
    history = (own.where(F.pmod("turn", F.lit(1 << STRETCH_BITS)) >= (1 << STRETCH_BITS) - history_turns)
               .withColumns({"stretch": F.col("stretch") + 1, "own": F.lit(False)}))
    # Stretches are few next to turns, and only those that have turns are listed.
    stretches = own.groupBy("conv_id", "stretch").agg(F.min("turn").alias("least"))
    later = (stretches.withColumn("first", F.min("least").over(Window.partitionBy("conv_id")))
             .where("least > first AND stretch > shiftright(first, %d)" % STRETCH_BITS)
             .select(F.col("conv_id").alias("conversation"), F.col("stretch").alias("later"), "first"))
    opening = (F.col("role") == "system") & F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("turn") == F.col("first"))
    system = (own.join(later, opening).withColumns({"stretch": F.col("later"), "own": F.lit(False)}).select(own.columns))
    return own.unionByName(history).unionByName(system)


def format_conversations(conversations: DataFrame, budget: int = 4096, history_tokens: int = 512,
                         history_turns: int = 4, trained_role: str = "assistant") -> DataFrame:
    """Cut conversations (``conv_id, turn, role, text``) into formatted training windows.

    Returns one row per window: ``conv_id, stretch, window`` (both rise along
    the conversation), the formatted ``text``, its number of turns ``n_turns``,
    of which the first ``n_repeated`` are context from earlier windows, and
    ``loss``, the stretches of ``text`` to train on as ``start, length`` in
    characters from 0.  Every turn of ``trained_role`` is trained on once.

    A window holds at most ``budget`` tokens, see :func:`token_count`, unless
    a single turn alone needs more; turns are never cut.  An opening system
    turn returns in every window, and up to ``history_turns`` turns of at most
    ``history_tokens`` tokens together precede the new ones.  Null roles and
    texts count as empty, null turn numbers as 0.  Rows with the same turn
    number are ordered by role and text, and repeated rows are turns of their
    own.  Rows without a conversation id form one conversation.  Other columns
    are ignored.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    stretch = Window.partitionBy("conv_id", "stretch")
    order = stretch.orderBy("turn", "own", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    rows = (_stretched(turns, history_turns)
            .withColumn("tokens", F.greatest(token_count(F.col("text")), F.lit(1)))
            .withColumn("place", F.row_number().over(order))
            .withColumn("system_tokens", F.first(F.when(F.col("role") == "system", F.col("tokens"))).over(so_far))
            .withColumn("context", (F.col("place") == 1) & F.col("system_tokens").isNotNull())
            # Turns of more than half the room stand alone; the others fill cells of half the room.
            .withColumn("half", F.greatest(F.lit(budget // 8), F.floor(
                (budget - history_tokens - F.coalesce("system_tokens", F.lit(0))) / 2)))
            .withColumn("large", F.col("tokens") > F.col("half"))
            .withColumn("passed", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .withColumn("cell", F.floor(F.coalesce(
                F.sum(F.when(F.col("own") & ~F.col("large"), F.col("tokens"))).over(before), F.lit(0)) / F.col("half")))
            .withColumn("previous", F.lag(F.struct("own", "large", "cell")).over(order))
            .withColumn("opens", F.col("own") & F.coalesce(
                ~F.col("previous.own") | F.col("large") | F.col("previous.large")
                | (F.col("cell") != F.col("previous.cell")), F.lit(True)))
            .withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far))
            .withColumn("windows", F.max("window").over(stretch)))

    later = [F.when(F.lead("opens", i).over(order)
                    & (F.lead("passed", i).over(order) - F.col("passed") <= history_tokens),
                    F.lead("window", i).over(order)) for i in range(1, history_turns + 1)]
    everywhere = F.when(F.col("windows") > 0, F.sequence(F.lit(1).cast("bigint"), "windows"))
    parts = (rows.withColumn("later", F.array_compact(F.array(F.when(F.col("own"), F.col("window")), *later)))
             .select("conv_id", "stretch", "place", "role", "text", "own", F.col("window").alias("home"),
                     F.explode(F.when(F.col("context"), everywhere).otherwise(F.col("later"))).alias("window"))
             .withColumn("new", F.col("own") & (F.col("home") == F.col("window")))
             .withColumn("head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)))
             .withColumn("body", escaped(F.col("text")))
             .withColumn("piece", F.concat("head", "body", F.lit(END))))
    within = (Window.partitionBy("conv_id", "stretch", "window").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum(F.length("piece")).over(within), F.lit(0)) + F.length("head")
    trained = F.when(F.col("new") & (F.col("role") == trained_role),
                     F.struct(start.alias("start"), F.length("body").cast("bigint").alias("length")))
    return (parts.withColumn("loss", trained).groupBy("conv_id", "stretch", "window")
            .agg(F.sort_array(F.collect_list(F.struct("place", "piece", "loss"))).alias("turns"),
                 F.count(F.lit(1)).alias("n_turns"), F.count_if(~F.col("new")).alias("n_repeated"))
            .select("conv_id", "stretch", "window", F.array_join("turns.piece", "").alias("text"),
                    "n_turns", "n_repeated", F.array_compact("turns.loss").alias("loss")))


def new_turns() -> Column:
    """The turns first shown in a formatted window, read back from its text."""
    pieces = F.split("text", rf"\Q{END}\E", -1)
    parts = F.transform(F.slice(pieces, F.col("n_repeated").cast("int") + 1, (F.col("n_turns") - F.col("n_repeated")).cast("int")),
                        lambda piece: F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), rf"\Q{TEXT}\E", 2))
    return F.transform(parts, lambda part: F.struct(unescaped(part[0]).alias("role"), unescaped(part[1]).alias("text")))


def loss_text() -> Column:
    """All text under the loss mask of a formatted window, in order."""
    return F.array_join(F.transform("loss", lambda span: unescaped(
        F.substring(F.col("text"), span["start"] + 1, span["length"]))), "")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows say, for comparison with the source.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn
    in order, ``loss_sha256`` the text trained on.  A digest needs a whole
    conversation in one row.
    """
    said = (windows.withColumn("said", F.array_join(F.transform(
                new_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
            .withColumn("trained", loss_text()))
    return (said.groupBy("conv_id").agg(
                F.sort_array(F.collect_list(F.struct("stretch", "window", "said", "trained"))).alias("parts"),
                F.sum(F.col("n_turns") - F.col("n_repeated")).alias("n_turns"),
                F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                    F.length(F.array_join("parts.trained", "")).cast("bigint").alias("loss_chars"),
                    F.sha2(F.array_join("parts.trained", ""), 256).alias("loss_sha256"), "formatted_chars"))
