"""Data context for questions about symbols, and the prompts built from it.

Blocks (Markdown tables of recent prices, indicators, the latest snapshot and
historical ranges) are rendered once per symbol, not once per question, and
joined to questions by the symbols they mention.  Mentions are found with an
equi-join on a word of the symbol, so no question is ever paired with every
symbol.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exprs import date_text, plain_text

# Fixed texts of the context: the no-data message, the system prompt lead-in
# and the titles of the two all-symbol blocks.
NO_DATA = "No relevant database data found."
SYSTEM_PREFIX = (
    "You are a market data assistant. Answer the user's question using the database context below; "
    "say so when the context does not contain the answer.\n\nDatabase context:\n"
)
SNAPSHOT_TITLE = "### Latest Market Price Snapshot (All Active Tickers):"
RANGES_TITLE = "### Historical Price Ranges & Volatility:"


# ---------------------------------------------------------------- questions and mentions

def questions(turns: DataFrame) -> DataFrame:
    """User turns, one per (conversation, turn); stored copies are dropped."""
    return turns.where(F.col("role") == "user").dropDuplicates(["conv_id", "turn"])


WORD_CHARS = r"_\p{L}\p{Nd}"


def _parts(text: str) -> Column:
    """Distinct words of a text in lower case, and each of its other characters."""
    found = F.regexp_extract_all(text, F.lit(f"([{WORD_CHARS}]+|[^{WORD_CHARS}])"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda part: F.lower(part)))


def symbol_mentions(questions_df: DataFrame, symbols: DataFrame) -> DataFrame:
    """(conv_id, turn, symbol) for every symbol a question mentions as a whole word, ignoring case.

    A question that mentions a symbol has each of the symbol's parts, so the two
    meet on the longest one.  A symbol of several parts is then looked for in
    the text as it stands.
    """
    syms = symbols.select("symbol").distinct().where(F.length("symbol") > 0)
    rarest = F.array_max(F.transform(_parts("symbol"), lambda p: F.struct(p.rlike(f"[{WORD_CHARS}]"), F.length(p), p.alias("part"))))
    keyed = syms.select("symbol", rarest["part"].alias("part"))
    found = questions_df.select("conv_id", "turn", F.explode(_parts("text")).alias("part")).join(keyed, "part")

    quoted = F.replace("symbol", F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    pattern = F.concat(F.lit(f"(?iu)(?<![{WORD_CHARS}])\\Q"), quoted, F.lit(f"\\E(?![{WORD_CHARS}])"))
    whole = (F.col("part") == F.lower("symbol")) & F.col("part").rlike(f"[{WORD_CHARS}]")
    mentioned = found.join(questions_df.select("conv_id", "turn", "text"), ["conv_id", "turn"]).where(whole | F.regexp_like("text", pattern))
    return mentioned.select("conv_id", "turn", "symbol").distinct()


# ---------------------------------------------------------------- Markdown blocks

def _row_line(cells: list[Column]) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *[F.coalesce(c, F.lit("")) for c in cells]), F.lit(" |"))


def _table_head(columns: list[str]) -> str:
    return "| " + " | ".join(columns) + " |\n" + "|" + "---|" * len(columns)


def _num(c: str) -> Column:
    return plain_text(c, 2)


def _int(c: str) -> Column:
    return F.col(c).cast("bigint").cast("string")


def _blocks(rows: DataFrame, key: list[str], order: str, line: Column, title, columns: list[str]) -> DataFrame:
    """One block per key: title, table head and the rows' lines in ``order``.

    ``title`` maps the number of rows shown (a Column) to the title line.
    """
    lines = rows.select(*key, F.col(order).alias("_o"), line.alias("_line"))
    grouped = lines.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("_o", "_line"))).alias("_rows")
    )
    body = F.array_join(F.transform("_rows", lambda r: r["_line"]), "\n")
    shown = F.size("_rows").cast("int")
    return grouped.select(
        *key,
        shown.alias("rows"),
        F.concat_ws("\n", title(shown), F.lit(_table_head(columns)), body).alias("block"),
    )


def last_rows(df: DataFrame, time_col: str, n: int) -> DataFrame:
    """Each symbol's ``n`` latest rows (a per-symbol top-n, planned as a group limit)."""
    w = Window.partitionBy("symbol").orderBy(F.desc(time_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


PRICE_COLUMNS = ["date", "daily_open", "daily_high", "daily_low", "daily_close", "daily_volume"]
INDICATOR_COLUMNS = ["date", "close", "sma_20", "sma_50", "ema_50", "ema_200"]


def _symbol_title(label: str):
    return lambda k: F.concat(F.lit("### "), F.col("symbol"), F.lit(f" {label} (Last "), k, F.lit(" trading days):"))


def price_context(daily: DataFrame, n: int = 10) -> DataFrame:
    """Each symbol's last ``n`` daily bars, oldest first, as a titled Markdown block."""
    rows = last_rows(daily, "date", n)
    line = _row_line([date_text("date"), *[_num(c) for c in PRICE_COLUMNS[1:5]], _int("daily_volume")])
    return _blocks(rows, ["symbol"], "date", line, _symbol_title("Price History"), PRICE_COLUMNS)


def indicator_context(indicators: DataFrame, n: int = 10) -> DataFrame:
    """Each symbol's last ``n`` indicator rows, oldest first, as a titled Markdown block."""
    rows = last_rows(indicators, "timestamp", n)
    line = _row_line([date_text("timestamp"), *[_num(c) for c in INDICATOR_COLUMNS[1:]]])
    return _blocks(rows, ["symbol"], "timestamp", line, _symbol_title("Technical Indicators"), INDICATOR_COLUMNS)


SNAPSHOT_COLUMNS = ["symbol", "date", "daily_open", "daily_high", "daily_low", "daily_close", "daily_volume"]
RANGE_COLUMNS = ["symbol", "data_points", "min_price", "max_price", "volatility_stddev"]


def snapshot_block(snapshot: DataFrame) -> DataFrame:
    """The latest-date snapshot of every symbol as one block (one line per symbol)."""
    line = _row_line([F.col("symbol"), date_text("date"), *[_num(c) for c in SNAPSHOT_COLUMNS[2:6]], _int("daily_volume")])
    return _blocks(snapshot.withColumn("_k", F.lit("snapshot")), ["_k"], "symbol", line, lambda k: F.lit(SNAPSHOT_TITLE),
                   SNAPSHOT_COLUMNS)


def ranges_block(ranges: DataFrame) -> DataFrame:
    """Historical price ranges of every symbol as one block (one line per symbol)."""
    line = _row_line([F.col("symbol"), _int("data_points"), *[_num(c) for c in RANGE_COLUMNS[2:]]])
    return _blocks(ranges.withColumn("_k", F.lit("ranges")), ["_k"], "symbol", line, lambda k: F.lit(RANGES_TITLE),
                   RANGE_COLUMNS)


def context_blocks(prices: DataFrame, indicators: DataFrame, snapshot: DataFrame, ranges: DataFrame) -> DataFrame:
    """All blocks: ``kind`` price or indicators per symbol, snapshot and ranges with a NULL symbol."""
    per_symbol = prices.select(F.lit("price").alias("kind"), "symbol", "block").unionByName(
        indicators.select(F.lit("indicators").alias("kind"), "symbol", "block")
    )
    whole = snapshot.select(F.col("_k").alias("kind"), F.lit(None).cast("string").alias("symbol"), "block").unionByName(
        ranges.select(F.col("_k").alias("kind"), F.lit(None).cast("string").alias("symbol"), "block")
    )
    return per_symbol.unionByName(whole)


def general_context(blocks: DataFrame) -> Column:
    """The snapshot and ranges blocks, for questions that mention no symbol; it grows with the number of symbols."""
    text = F.concat_ws(
        "\n\n",
        blocks.where(F.col("kind") == "snapshot").select("block").scalar(),
        blocks.where(F.col("kind") == "ranges").select("block").scalar(),
    )
    return F.when(text == "", F.lit(NO_DATA)).otherwise(text)


def retrieve_context(questions_df: DataFrame, mentions: DataFrame, blocks: DataFrame, with_general: bool = True) -> DataFrame:
    """Per question: its mentioned symbols' price and indicator blocks (symbol order), else the
    snapshot and ranges blocks; blocks joined by a blank line; a fixed message when none exist.

    Without ``with_general``, questions that mention no symbol have a NULL context, so
    that a further join need not move the same long text for each of them.
    """
    kind_order = F.when(F.col("kind") == "price", 0).otherwise(1)
    per_symbol = blocks.where(F.col("kind").isin("price", "indicators")).select(
        "symbol", kind_order.alias("_ko"), "block"
    )
    found = mentions.join(per_symbol, "symbol", "left")
    grouped = found.groupBy("conv_id", "turn").agg(
        F.count_distinct("symbol").cast("int").alias("mentioned"),
        F.array_sort(
            F.collect_list(F.when(F.col("block").isNotNull(), F.struct("symbol", "_ko", "block")))
        ).alias("_blocks"),
    )
    mentioned_text = F.array_join(F.transform("_blocks", lambda b: b["block"]), "\n\n")
    general = general_context(blocks) if with_general else F.lit(None).cast("string")
    rows = questions_df.select("conv_id", "turn").join(grouped, ["conv_id", "turn"], "left")
    found_text = F.when(mentioned_text == "", F.lit(NO_DATA)).otherwise(mentioned_text)
    return rows.select(
        "conv_id",
        "turn",
        F.coalesce("mentioned", F.lit(0)).cast("int").alias("mentioned"),
        F.when(F.col("mentioned") > 0, found_text).otherwise(general).alias("context"),
    )


def assemble_prompts(turns: DataFrame, contexts: DataFrame, history: int = 6, general: Column | None = None) -> DataFrame:
    """Per question: a system message holding its context, the last ``history`` earlier
    user/assistant messages in turn order, then the question itself.

    ``general`` is the text of questions whose context is NULL; it is put in after all shuffles.
    """
    context = F.col("context") if general is None else F.coalesce("context", general)
    convo = turns.where(F.col("role").isin("user", "assistant")).dropDuplicates(["conv_id", "turn"])
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-history, -1)
    with_hist = convo.withColumn(
        "_hist", F.collect_list(F.struct(F.col("role"), F.col("text").alias("content"))).over(w)
    ).where(F.col("role") == "user")
    rows = with_hist.join(contexts, ["conv_id", "turn"])
    system = F.array(F.struct(F.lit("system").alias("role"), F.concat(F.lit(SYSTEM_PREFIX), context).alias("content")))
    question = F.array(F.struct(F.lit("user").alias("role"), F.col("text").alias("content")))
    return rows.select(
        "conv_id",
        "turn",
        F.size("_hist").cast("int").alias("n_history"),
        F.concat(system, F.col("_hist"), question).alias("messages"),
    )


def generate_answers(prompts: DataFrame, ask, model: str) -> DataFrame:
    """Send each prompt's messages to a chat model and keep its answer with the context and model name.

    ``ask(messages, model) -> str`` is the client call (for example an HTTP
    request to a model server); it runs on the executors, one batch of prompts
    at a time, so answering spreads over the prompt partitions.  The context is
    the system message's content.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers, contexts = [], []
            for messages in pdf["messages"]:
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                contexts.append(msgs[0]["content"] if msgs and msgs[0]["role"] == "system" else None)
                answers.append(ask(msgs, model))
            yield pd.DataFrame(
                {"conv_id": pdf["conv_id"], "turn": pdf["turn"], "response": answers, "data_context": contexts,
                 "model": model}
            )

    schema = "conv_id bigint, turn int, response string, data_context string, model string"
    return prompts.select("conv_id", "turn", "messages").mapInPandas(run, schema)
