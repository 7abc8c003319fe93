"""Report text: board tables, the data digest, chat prompts, generation and
Markdown documents.

All text is assembled with JVM string functions over small per-date rows.
Only the call to the text generator runs in Python, in ``mapInPandas``,
with one generator created per partition.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.text import MISSING, format_count, format_value
from quoteflow.operators.joins import broadcast_if_small
from quoteflow.session import ensure_workers_import_package
from quoteflow.operators.rankings import BOARDS

# Column header of each board's text table.
BOARD_VALUE_HEADER = {"gainers": "change_pct", "losers": "change_pct", "turnover": "amount_num"}

# Report wording that readers of the daily report expect verbatim.
DIGEST_TITLE = "今日A股市场概况（"
BOARD_TITLES = {"gainers": "涨幅前{k}:", "losers": "跌幅前{k}:", "turnover": "成交额前{k}:"}
DOCUMENT_TITLE = "# A股市场日报 ("

SYSTEM_PROMPT = "你以资深A股分析师的身份写作，读者是收盘后查看当天报告的投资者。"
USER_PROMPT_HEAD = (
    "以下摘要来自一个交易日的收盘数据。请据此写一篇中文短报告，全文300至500字，"
    "内容涵盖市场概况、估值位置、热门板块，以及一至两项风险。\n\n"
)

GenerateFn = Callable[[list, float, int], str]


def board_texts(boards: DataFrame, groups: DataFrame | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """One text table per (group, board): a header line, then one line per rank.

    ``boards`` has ``by + (board, rank, code, name, value)``.  ``groups`` lists
    the groups that must get all three boards even when a board is empty
    (default: one global group).  Each board holds at most k rows, so the
    per-board list is small.
    """
    if groups is None:
        groups = boards.sparkSession.range(1).select()
    skeleton = groups.select(*by, F.explode(F.array(*[F.lit(b) for b in BOARDS])).alias("board"))
    line = F.concat_ws(
        " ", F.col("code"), F.coalesce(F.col("name"), F.lit(MISSING)), format_value("value")
    )
    entries = boards.select(*by, "board", F.struct("rank", line.alias("line")).alias("_e"))
    empty = skeleton.select(*by, "board", F.lit(None).cast(entries.schema["_e"].dataType).alias("_e"))
    value_header = F.lit(None).cast("string")
    for board, column in BOARD_VALUE_HEADER.items():
        value_header = F.when(F.col("board") == board, F.lit(column)).otherwise(value_header)
    header = F.concat_ws(" ", F.lit("code"), F.lit("name"), value_header)
    lines = F.when(F.size("_rows") > 0,
                   F.array_join(F.transform("_rows", lambda r: r["line"]), "\n"))
    return (
        entries.unionByName(empty)
        .groupBy(*by, "board")
        .agg(F.array_sort(F.collect_list("_e")).alias("_rows"))
        .select(
            *by,
            "board",
            F.concat_ws("\n", header, lines).alias("text"),
        )
    )


def digest_text(k: int = 10) -> Column:
    """The digest block from per-date figures and the three board texts."""
    def fig(c):
        return format_value(c)

    return F.concat_ws(
        "\n",
        F.concat(F.lit(DIGEST_TITLE), F.date_format("report_date", "yyyy-MM-dd"), F.lit("）：")),
        F.concat(F.lit("上涨: "), format_count("up_count"), F.lit(" 只, 下跌: "),
                 format_count("down_count"), F.lit(" 只, 平盘: "), format_count("flat_count"),
                 F.lit(" 只")),
        F.concat(F.lit("全市场平均涨跌幅: "), fig("avg_change"), F.lit("%")),
        F.concat(F.lit("当前PE均值: "), fig("latest_pe"), F.lit(", 历史最高: "), fig("pe_max"),
                 F.lit(", 历史最低: "), fig("pe_min"), F.lit(", 历史均值: "), fig("pe_mean")),
        F.lit(""),
        F.lit(BOARD_TITLES["gainers"].format(k=k)), F.col("gainers_text"), F.lit(""),
        F.lit(BOARD_TITLES["losers"].format(k=k)), F.col("losers_text"), F.lit(""),
        F.lit(BOARD_TITLES["turnover"].format(k=k)), F.col("turnover_text"),
    )


def stats_digest(metrics: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """One digest per report date.

    ``metrics`` has one row per ``report_date`` with the headline figures;
    ``texts`` has ``(report_date, board, text)``.
    """
    wide = texts.groupBy("report_date").agg(
        *[F.max(F.when(F.col("board") == b, F.col("text"))).alias(f"{b}_text") for b in BOARDS]
    )
    return metrics.join(wide, "report_date", "left").select(
        "report_date", digest_text(k).alias("stats"))


def build_prompts(digests: DataFrame, system: str = SYSTEM_PROMPT,
                  user_head: str = USER_PROMPT_HEAD) -> DataFrame:
    """Chat requests: a system message and a user message holding the digest."""
    def msg(role, content):
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    return digests.select(
        "report_date",
        F.array(msg("system", F.lit(system)),
                msg("user", F.concat(F.lit(user_head), F.col("stats")))).alias("messages"),
    )


def _messages(value) -> list:
    return [{"role": m["role"], "content": m["content"]} for m in value]


def generate(prompts: DataFrame, make_generator: Callable[[], GenerateFn],
             model: str = "offline", temperature: float = 0.7,
             max_tokens: int = 1024) -> DataFrame:
    """Send each row's messages to a text generator and keep its reply.

    ``make_generator`` is called once per partition on the executor and must
    return ``fn(messages, temperature, max_tokens) -> str``; it must be
    picklable.  Output: ``report_date, generated_at, model, temperature,
    narrative``.  Generation is not repeatable, so callers write the result
    once instead of recomputing it.
    """
    schema = ("report_date date, generated_at timestamp_ntz, model string, "
              "temperature double, narrative string")
    ensure_workers_import_package(prompts.sparkSession)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make_generator()
        for pdf in batches:
            replies = [fn(_messages(m), temperature, max_tokens) for m in pdf["messages"]]
            now = pd.Timestamp.now(tz="UTC").tz_localize(None)
            yield pd.DataFrame({
                "report_date": pdf["report_date"],
                "generated_at": [now] * len(pdf),
                "model": [model] * len(pdf),
                "temperature": [float(temperature)] * len(pdf),
                "narrative": replies,
            })

    return prompts.select("report_date", "messages").mapInPandas(run, schema)


def report_document(drafts: DataFrame) -> DataFrame:
    """A dated level-one heading, a blank line, then the narrative as given.

    A NULL narrative gives a NULL document.
    """
    return drafts.select(
        "report_date",
        "generated_at",
        F.concat(F.lit(DOCUMENT_TITLE), F.date_format("report_date", "yyyy-MM-dd"),
                 F.lit(")\n\n"), F.col("narrative")).alias("document"),
    )


def usable(narrative: str = "narrative") -> Column:
    """True when the narrative holds at least one character that is not white space."""
    return F.coalesce(F.col(narrative).rlike(r"(?U)\S"), F.lit(False))


def newest_usable_drafts(drafts: DataFrame) -> DataFrame:
    """Per report date, the usable draft with the greatest ``generated_at``.

    Ties: ``model`` ascending, then ``narrative`` ascending.  Reduced with an
    aggregate, so many attempts for one date combine before the shuffle.
    """
    ok = drafts.where(usable())
    newest = ok.groupBy("report_date").agg(F.max("generated_at").alias("generated_at"))
    tied = ok.join(broadcast_if_small(newest), ["report_date", "generated_at"], "left_semi")
    best = tied.groupBy("report_date").agg(
        F.min(F.struct("model", "narrative", "generated_at")).alias("_b"))
    return best.select("report_date", "_b.generated_at", "_b.model", "_b.narrative")


# ---------------------------------------------------------------- generators

def echo_generator() -> GenerateFn:
    """Offline generator for dry runs: replies with the data part of the request.

    Lets a whole report job run end to end without a model service; the
    documents then carry the digest the model would have been given.
    """
    def fn(messages: list, temperature: float, max_tokens: int) -> str:
        user = next((m["content"] for m in messages if m["role"] == "user"), "")
        return user.removeprefix(USER_PROMPT_HEAD)

    return fn


def digest_hash_generator() -> GenerateFn:
    """Deterministic generator replying with the MD5 of the user message."""
    def fn(messages: list, temperature: float, max_tokens: int) -> str:
        user = next((m["content"] for m in messages if m["role"] == "user"), "")
        return hashlib.md5(user.encode("utf-8")).hexdigest()

    return fn
