"""Question-answering context jobs over chat turns, the registry and the marts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import context as C
from tickwise.operators import explore as E
from tickwise.operators import marts
from tickwise.operators.store import write_table
from tickwise.plans import layers, sql
from tickwise.plans.registry import active_symbols
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table

DICTIONARY_BYTES = "parquet.dictionary.page.size"


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.questions(read_table(spark, data_dir, "chat_turns"))


def symbol_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.symbol_mentions(_questions(spark, data_dir), active_symbols(spark, data_dir))


def price_context(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return C.price_context(layers.daily(spark, data_dir), n)


def indicator_context(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return C.indicator_context(layers.indicators(spark, data_dir), n)


def context_blocks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    daily = layers.daily(spark, data_dir)
    return C.context_blocks(
        C.price_context(daily, n),
        C.indicator_context(layers.indicators(spark, data_dir), n),
        C.snapshot_block(E.latest_snapshot(daily)),
        C.ranges_block(E.price_range_stats(daily)),
    )


def stored_blocks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Render every block once and store it, so questions join to a table, not to its plan.

    The clean bars and the daily mart are written first; the four kinds of
    block then read those tables instead of each re-deriving them from the feed.
    """
    work = new_work_dir(spark, "context")
    clean = write_table(layers.clean(spark, data_dir), os.path.join(work, "clean"))
    daily = write_table(marts.daily_prices(clean), os.path.join(work, "daily"))
    blocks = C.context_blocks(
        C.price_context(daily, n),
        C.indicator_context(marts.technical_indicators(clean), n),
        C.snapshot_block(E.latest_snapshot(daily)),
        C.ranges_block(E.price_range_stats(daily)),
    )
    return write_table(blocks, os.path.join(work, "blocks"))


def retrieve_context(spark: SparkSession, data_dir: str, n: int = 10, blocks: DataFrame | None = None,
                     with_general: bool = True) -> DataFrame:
    """Each question's context.

    Questions that mention no symbol share one text with lines for every symbol.
    From here on Parquet files may keep 64 MB of different values of a column,
    so that a file holds this text once instead of once for each question.
    """
    spark.conf.set(DICTIONARY_BYTES, str(64 << 20))
    blocks = blocks if blocks is not None else stored_blocks(spark, data_dir, n)
    return C.retrieve_context(_questions(spark, data_dir), symbol_mentions(spark, data_dir), blocks, with_general)


def assemble_prompts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    blocks = stored_blocks(spark, data_dir, n)
    contexts = retrieve_context(spark, data_dir, n, blocks, with_general=False)
    return C.assemble_prompts(read_table(spark, data_dir, "chat_turns"), contexts, general=C.general_context(blocks))


# Reference SQL (DuckDB) for the jobs above with their defaults.
def _plain(expr: str) -> str:
    return f"regexp_replace(printf('%.2f', {sql.rnd(expr, 2)}), '\\.?0+$', '')"


def _cell(expr: str) -> str:
    return f"coalesce({expr}, '')"


def _line(*exprs: str) -> str:
    return "'| ' || " + " || ' | ' || ".join(_cell(e) for e in exprs) + " || ' |'"


def _head(columns: list[str]) -> str:
    return "'" + "| " + " | ".join(columns) + " |\n" + "|" + "---|" * len(columns) + "'"


_QUESTIONS_CTE = """questions AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, text FROM chat_turns WHERE role = 'user')"""
_SYMBOLS_CTE = """symbols AS (
  SELECT DISTINCT symbol FROM instrument_registry WHERE is_active AND trim(symbol) <> ''
  UNION ALL SELECT '^QXC' WHERE NOT EXISTS (SELECT 1 FROM instrument_registry WHERE is_active AND trim(symbol) <> ''))"""
_MENTIONS_CTE = r"""mentions AS (
  SELECT DISTINCT q.conv_id, q.turn, s.symbol FROM questions q, symbols s
  WHERE regexp_matches(lower(q.text),
    '(^|[^\p{L}\p{Nd}_])' || regexp_replace(lower(s.symbol), '([^\p{L}\p{Nd}_ ])', '\\\1', 'g') || '([^\p{L}\p{Nd}_]|$)'))"""

_PRICE_BLOCKS = f"""price_blocks AS (
  SELECT symbol, CAST(count(*) AS INTEGER) AS rows,
    '### ' || symbol || ' Price History (Last ' || count(*) || ' trading days):' || chr(10) || {_head(C.PRICE_COLUMNS)} || chr(10) ||
    string_agg({_line("strftime(date, '%Y-%m-%d')", _plain('daily_open'), _plain('daily_high'), _plain('daily_low'),
                      _plain('daily_close'), 'CAST(daily_volume AS VARCHAR)')}, chr(10) ORDER BY date) AS block
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM daily) WHERE rn <= 10
  GROUP BY symbol)"""

_INDICATOR_BLOCKS = f"""indicator_blocks AS (
  SELECT symbol, CAST(count(*) AS INTEGER) AS rows,
    '### ' || symbol || ' Technical Indicators (Last ' || count(*) || ' trading days):' || chr(10) || {_head(C.INDICATOR_COLUMNS)} || chr(10) ||
    string_agg({_line("strftime(timestamp, '%Y-%m-%d')", _plain('close'), _plain('sma_20'), _plain('sma_50'),
                      _plain('ema_50'), _plain('ema_200'))}, chr(10) ORDER BY timestamp) AS block
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn FROM indicators) WHERE rn <= 10
  GROUP BY symbol)"""

_GENERAL_BLOCKS = f"""general_blocks AS (
  SELECT 'snapshot' AS kind, '{C.SNAPSHOT_TITLE}' || chr(10) || {_head(C.SNAPSHOT_COLUMNS)} || chr(10) ||
    string_agg({_line('symbol', "strftime(date, '%Y-%m-%d')", _plain('daily_open'), _plain('daily_high'),
                      _plain('daily_low'), _plain('daily_close'), 'CAST(daily_volume AS VARCHAR)')}, chr(10) ORDER BY symbol) AS block
  FROM daily WHERE date = (SELECT max(date) FROM daily)
  UNION ALL
  SELECT 'ranges', '{C.RANGES_TITLE}' || chr(10) || {_head(C.RANGE_COLUMNS)} || chr(10) ||
    string_agg({_line('symbol', 'CAST(n AS VARCHAR)', _plain('lo'), _plain('hi'), _plain('sd'))}, chr(10) ORDER BY symbol)
  FROM (SELECT symbol, count(daily_close) AS n, min(daily_close) AS lo, max(daily_close) AS hi,
               stddev_samp(daily_close) AS sd FROM daily GROUP BY symbol))"""

_ALL_BLOCKS = [*sql.WITH_DAILY, *sql.INDICATOR_CTES, _PRICE_BLOCKS, _INDICATOR_BLOCKS, _GENERAL_BLOCKS]

SYMBOL_MENTIONS_SQL = sql.with_ctes(_QUESTIONS_CTE, _SYMBOLS_CTE, _MENTIONS_CTE, body="SELECT * FROM mentions")

PRICE_CONTEXT_SQL = sql.with_ctes(*sql.WITH_DAILY, _PRICE_BLOCKS, body="SELECT * FROM price_blocks")

INDICATOR_CONTEXT_SQL = sql.with_ctes(*sql.WITH_INDICATORS, _INDICATOR_BLOCKS, body="SELECT * FROM indicator_blocks")

CONTEXT_BLOCKS_SQL = sql.with_ctes(
    *_ALL_BLOCKS,
    body="""SELECT 'price' AS kind, symbol, block FROM price_blocks
UNION ALL SELECT 'indicators', symbol, block FROM indicator_blocks
UNION ALL SELECT kind, NULL, block FROM general_blocks""",
)

RETRIEVE_CONTEXT_SQL = sql.with_ctes(
    *_ALL_BLOCKS, _QUESTIONS_CTE, _SYMBOLS_CTE, _MENTIONS_CTE,
    """per_question AS (
  SELECT m.conv_id, m.turn, count(DISTINCT m.symbol) AS mentioned,
    string_agg(b.block, chr(10) || chr(10) ORDER BY m.symbol, b.k) AS ctx
  FROM mentions m LEFT JOIN (SELECT symbol, 0 AS k, block FROM price_blocks
                             UNION ALL SELECT symbol, 1, block FROM indicator_blocks) b USING (symbol)
  GROUP BY 1, 2)""",
    body=f"""SELECT q.conv_id, q.turn, CAST(coalesce(p.mentioned, 0) AS INTEGER) AS mentioned,
  coalesce(nullif(CASE WHEN coalesce(p.mentioned, 0) > 0 THEN p.ctx
       ELSE concat_ws(chr(10) || chr(10), (SELECT block FROM general_blocks WHERE kind = 'snapshot'),
                      (SELECT block FROM general_blocks WHERE kind = 'ranges')) END, ''), '{C.NO_DATA}') AS context
FROM questions q LEFT JOIN per_question p USING (conv_id, turn)""",
)
