"""Aligning two tokenizers, against a token-by-token merge over small made-up texts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sporecast.llm import alignment
from sporecast.llm.alignment import common_ends, link_report, token_pair, tokenizer_files

TEXTS = {
    1: "The spores drop at night; the spores drop at dawn.",
    2: "the  spores\n\ndrop at\tnight",
    3: None,
    4: "",
    5: " ",
    6: "naïve 漢字かな 😀 é",
    7: "a ▁ literal mark is not a space",
    8: "<|endoftext|> and </s> are plain text here",
    9: "x" * 3000,
    10: "unspacedtextthatgoesonandon" * 40,
    11: "spores " * 900,
}


def merged(rows):
    """Per row (id, tokens of both, groups, links, best links, sum of counts, digest) by walking both token lists."""
    pair = token_pair(tokenizer_files())
    first = Tokenizer.from_str(tokenizer_files().byte_level)
    first.encode_special_tokens = True
    per_text, texts_with = [], Counter()
    for doc_id, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.second.encode(text) if text else []
        a_bytes = [pair.first_bytes.join(np.array([i])).tobytes() for i in a]
        b_bytes = [pair.second_bytes.join(np.array([i])).tobytes() for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]), np.cumsum([len(t) for t in b_bytes])
        links, groups, i, j = [], [([], [])], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            a_done, b_done = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
            if a_done:
                groups[-1][0].append(a[i])
            if b_done:
                groups[-1][1].append(b[j])
            i, j = i + a_done, j + b_done
            if a_done and b_done:
                groups.append(([], []))
        groups.pop()
        texts_with.update(set(links))
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        per_text.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    highest = defaultdict(int)
    for (first, _), n in texts_with.items():
        highest[first] = max(highest[first], n)
    return [
        (*head, len(links), sum(texts_with[p] == highest[p[0]] for p in links), sum(texts_with[p] for p in links), digest)
        for *head, links, digest in per_text
    ]


@pytest.mark.parametrize("widespread", [0, 5, 1 << 18])
def test_report_equals_a_merge_of_both_token_lists(spark, widespread):
    rows = [*TEXTS.items(), (1, "another text under a used id"), (None, "no id")]
    table = [(i, t, "clash", 1) for i, t in rows]
    documents = spark.createDataFrame(table, "doc_id long, text string, pairs string, row int").repartition(3)
    found = link_report(spark, documents, tokenizer_files(), widespread).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, merged(rows)))


def test_texts_are_cut_only_where_tokens_end():
    pair = token_pair(tokenizer_files())
    spaces = [" ", "  ", "\n", "\t ", "\u00a0", "\u2003", "\u3000", "\x85"]
    texts = [f"a{first}b{second} c{last}" for first in spaces for second in spaces for last in ["", *spaces]]
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    a, b, *_ = alignment.align_texts(np.array([len(r) for r in raw]), np.concatenate(raw), pair)
    assert a.to_pylist() == [pair.first.encode_ordinary(f" {t}") for t in texts]
    assert b.to_pylist() == [pair.second.encode(t) for t in texts]


def test_token_lists_are_read_in_short_batches(spark, monkeypatch):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before, during, describe = spark.conf.get(setting), [], alignment.describe_links

    def noting(*arguments):
        during.append(int(spark.conf.get(setting)))
        return describe(*arguments)

    monkeypatch.setattr(alignment, "describe_links", noting)
    link_report(spark, spark.createDataFrame([(1, "spores")], "doc_id long, text string"), tokenizer_files())
    assert during == [alignment.TOKEN_ROWS] and spark.conf.get(setting) == before


def test_empty_table_gives_no_rows(spark):
    assert link_report(spark, spark.createDataFrame([], "doc_id long, text string"), tokenizer_files()).count() == 0


def test_common_ends_are_the_values_of_both_lists():
    rng = np.random.default_rng(3)
    for common in (0, 1, 40):
        shared = rng.integers(0, 10_000, common) * 3
        a = np.unique(np.r_[shared, rng.integers(0, 10_000, 300) * 3 + 1])
        b = np.unique(np.r_[shared, rng.integers(0, 10_000, 300) * 3 + 2])
        places = common_ends(a, b, np.array([0, 100]), np.array([100, len(a)]))
        assert a[places].tolist() == np.unique(shared).tolist()
