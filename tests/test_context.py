"""Context jobs against reference SQL, and prompt assembly properties."""

from __future__ import annotations

import random

import pytest

from compare import assert_same
from tickwise.operators import context as C
from tickwise.plans import context as X

CASES = [
    ("symbol_mentions", X.symbol_mentions, X.SYMBOL_MENTIONS_SQL),
    ("price_context", X.price_context, X.PRICE_CONTEXT_SQL),
    ("indicator_context", X.indicator_context, X.INDICATOR_CONTEXT_SQL),
    ("context_blocks", X.context_blocks, X.CONTEXT_BLOCKS_SQL),
    ("retrieve_context", X.retrieve_context, X.RETRIEVE_CONTEXT_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, name, job, query):
    assert_same(job(spark, data_dir), duck.sql(query))


def test_mentions_on_odd_rows(spark, odd_dir):
    from compare import duck_for

    assert_same(X.symbol_mentions(spark, odd_dir), duck_for(odd_dir).sql(X.SYMBOL_MENTIONS_SQL))


def test_boundaries(spark):
    # Made-up question text for the test.
    text = "Buy $abcde, (ABCDE) or preABCDE? ^QXC x_y é1 \\E.+ a.c"
    names = ["abcde", "^qxc", "x_y", "y", "é1", "1", "^", "\\E.+", "a.c", "or preABC", "or preABCDE", "b.c", "!"]
    found = C.symbol_mentions(
        spark.createDataFrame([(1, 0, text), (2, 0, None), (3, 0, "abc")], "conv_id long, turn int, text string"),
        spark.createDataFrame([(n,) for n in names], "symbol string"),
    )
    assert {(r.conv_id, r.symbol) for r in found.collect()} == {
        (1, n) for n in ("abcde", "^qxc", "x_y", "é1", "\\E.+", "a.c", "or preABCDE")
    }
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_mentions_rules(spark):
    # Made-up questions for the test.
    qs = spark.createDataFrame(
        [(1, 0, "How is $abcde, doing?"), (1, 2, "preABCDE no"), (2, 0, "vs ^QXC today"), (2, 1, "（ABCDE）"),
         (3, 0, "hold it"), (3, 1, "ABCDE-B and BRK")],
        "conv_id long, turn int, text string",
    )
    syms = spark.createDataFrame([("ABCDE",), ("^QXC",), ("HOLD",), ("ABCDE-B",)], "symbol string")
    got = {(r.conv_id, r.turn, r.symbol) for r in C.symbol_mentions(qs, syms).collect()}
    assert got == {(1, 0, "ABCDE"), (2, 0, "^QXC"), (2, 1, "ABCDE"), (3, 0, "HOLD"), (3, 1, "ABCDE-B"), (3, 1, "ABCDE")}


def test_prompts(spark, data_dir):
    prompts = X.assemble_prompts(spark, data_dir)
    ctx = {(r.conv_id, r.turn): r.context for r in X.retrieve_context(spark, data_dir).collect()}
    turns = spark.read.parquet(f"{data_dir}/chat_turns.parquet").dropDuplicates(["conv_id", "turn"]).collect()
    by_conv = {}
    for t in turns:
        by_conv.setdefault(t.conv_id, []).append(t)
    rows = prompts.collect()
    assert len(rows) == len(ctx)
    for r in rows:
        msgs = r.messages
        assert msgs[0].role == "system" and ctx[(r.conv_id, r.turn)] in msgs[0].content
        earlier = sorted((t for t in by_conv[r.conv_id] if t.turn < r.turn and t.role in ("user", "assistant")),
                         key=lambda t: t.turn)[-6:]
        assert r.n_history == len(earlier) == len(msgs) - 2
        assert [(m.role, m.content) for m in msgs[1:-1]] == [(t.role, t.text) for t in earlier]
        question = next(t for t in by_conv[r.conv_id] if t.turn == r.turn)
        assert (msgs[-1].role, msgs[-1].content) == ("user", question.text)


def test_generate_answers_keeps_context_and_model(spark, data_dir):
    prompts = X.assemble_prompts(spark, data_dir)

    def ask(messages, model):
        # Made-up stand-in for a chat model: echoes the last question.
        return f"{model}: {messages[-1]['content'][:20]}"

    out = {(r.conv_id, r.turn): r for r in C.generate_answers(prompts, ask, "echo").collect()}
    for p in prompts.collect():
        r = out[(p.conv_id, p.turn)]
        assert r.model == "echo" and r.data_context == p.messages[0].content
        assert r.response == "echo: " + p.messages[-1].content[:20]


def test_general_text_joins_after_the_shuffles(spark):
    """Chat turns and blocks made up for the test."""
    turns = spark.createDataFrame([(1, 0, "user", "any news"), (1, 1, "user", "and AAA")], "conv_id long, turn int, role string, text string")
    mentions = spark.createDataFrame([(1, 1, "AAA")], "conv_id long, turn int, symbol string")
    blocks = spark.createDataFrame([("price", "AAA", "bars"), ("snapshot", None, "all"), ("ranges", None, "wide")], "kind string, symbol string, block string")
    contexts = C.retrieve_context(C.questions(turns), mentions, blocks, with_general=False)
    assert {r.turn: r.context for r in contexts.collect()} == {0: None, 1: "bars"}
    prompts = C.assemble_prompts(turns, contexts, general=C.general_context(blocks)).collect()
    assert {r.turn: r.messages[0].content for r in prompts} == {0: C.SYSTEM_PREFIX + "all\n\nwide", 1: C.SYSTEM_PREFIX + "bars"}


def test_files_hold_the_general_context_once(spark, data_dir, tmp_path):
    text = random.Random(1).randbytes(1_000_000).hex()
    blocks = spark.createDataFrame([("snapshot", None, text)], "kind string, symbol string, block string")
    contexts = X.retrieve_context(spark, data_dir, blocks=blocks)
    contexts.coalesce(1).write.parquet(str(tmp_path / "contexts"))
    written = spark.read.parquet(str(tmp_path / "contexts"))
    assert written.where(written.context == text).count() > 3
    assert sum(f.stat().st_size for f in (tmp_path / "contexts").glob("*.parquet")) < 2 * len(text)
