"""Each reported column of the text jobs against a plain version of its rule, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tickwise.llm.byte_pairs import PIECES, RANK_FILE, encoding_round_trip, read_ranks
from tickwise.llm.language_rules import divergence_rules
from tickwise.llm.quality_model import document_quality
from tickwise.llm.repeated_text import previous_factors, repeated_passages
from tickwise.llm.secret_scan import secret_spans
from tickwise.llm.toxicity import toxic_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(texts):
    """The shared documents, and some with credentials, symbols and repeated lines; all of these are invented."""
    key, digest = "AKIA" + "QWERTYUIOPASDFGH", "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    words = " ".join(f"word{i}" for i in range(60))
    return texts | {
        401: f'é password = "hunter22" then API_KEY:short1 token=abc {key} {key[:-1]} {digest} {digest[:23]}',
        402: f"secret={digest} secret: {key} apikey='{digest}' ſecret=abcdefgh PassWd=abcdefgh",
        403: f"{words}\n# * | a line\n\n \n# * | a line\n<b> $5 & %\r\n# * | a line",
        404: f"{words} one two three one two three one two",
        405: "a b c a b c " * 12,
        406: " ".join(f"w{i}" for i in range(49)),
    }


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web") for i, t in corpus.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in corpus]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_repeated_passages(spark, corpus, folder):
    seen, want = set(), {}
    for i, text in sorted(corpus.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            gone[p : p + 100] |= data[p : p + 100] in seen
            seen.add(data[p : p + 100])
        gone = gone[:-1]
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want[i] = (len(data), int(gone.sum()), spans, sha(np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert {r[0]: tuple(r[1:]) for r in repeated_passages(spark, folder).collect()} == want
    assert sum(n for _, n, _, _ in want.values()) > 1000


@pytest.mark.parametrize("length", [1, 3, 8, 11])
def test_longest_previous_factors(length):
    rng = np.random.default_rng(length)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    places = np.flatnonzero(rng.random(600 - length + 1) < 0.7)
    seen, want = set(), []
    for p in places:
        want.append(length * (data[p : p + length].tobytes() in seen))
        seen.add(data[p : p + length].tobytes())
    assert previous_factors(data, places, length).tolist() == want and 0 < sum(want) < length * len(want)


def test_secret_spans(spark, corpus, folder):
    rows = {r["doc_id"]: r for r in secret_spans(spark, folder).collect()}
    assert rows.keys() == corpus.keys()
    for i, text in corpus.items():
        found = [(m.start(), k, kind, m.end()) for k, (kind, (rule, least)) in enumerate(SECRETS.items())
                 for m in rule.finditer(text or "") if len(m[1]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        counts = Counter(kind for _, _, kind, _ in found)
        assert [rows[i][f"n_{kind}"] for kind in SECRETS] == [counts[kind] for kind in SECRETS], text
        assert rows[i]["base_sha256"] == sha(",".join(base))
        assert set(base) <= set(rows[i]["spans"].split(","))


def test_divergence_rules(spark, corpus, folder):
    rows = {r["doc_id"]: r for r in divergence_rules(spark, folder).collect()}
    assert rows.keys() == corpus.keys()
    for i, text in corpus.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        want = {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        }
        assert {c: rows[i][c] for c in want} == want, text
        assert not (want["base_failed"] and rows[i]["kept"])


def test_encoding_round_trip(spark, corpus, folder):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encode = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    ids = {i: encode(t or "") for i, t in corpus.items()}
    want = {i: (len(own), sha(" ".join(map(str, own))), sha(corpus[i] or "")) for i, own in ids.items()}
    assert {r[0]: tuple(r[1:]) for r in encoding_round_trip(spark, folder).collect()} == want


@pytest.mark.parametrize("job,parts,kept_back", [(document_quality, 3, 1), (toxic_documents, 5, 0)], ids=["quality", "toxicity"])
def test_scores(spark, corpus, folder, job, parts, kept_back):
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(corpus)
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == kept_back)
