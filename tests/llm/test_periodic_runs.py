"""Periodic runs against a search over every period."""

from __future__ import annotations

import random

import pytest

from comarca.llm.periodic_runs import periodic_runs


def plain_runs(words: list[str], least_length: int, least_times: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_times + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = i - period, end - i + period
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, end)) for q in range(1, period))
            if length >= max(least_length, least_times * period) and not smaller:
                found.append((start, length, period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts(count: int, seed: int) -> list[str]:
    """Random words in repeated groups, made up for the test, between all kinds of white space."""
    pick, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        while len(words) < pick.randrange(90):
            group = [pick.choice(["a", "b", "cc", "dé"]) for _ in range(pick.randrange(1, 8))]
            words += (group * pick.randrange(1, 8))[: pick.randrange(1, 40)]
        texts.append("".join(w + pick.choice([" ", "\n", "\t \r", "\x0b\x0c"]) for w in words))
    return texts


@pytest.mark.parametrize("least_length, least_times", [(6, 4), (1, 3)])
def test_runs_equal_a_search_over_every_period(spark, least_length, least_times):
    texts = [None, "", " \n ", "x", "x " * 5, "x " * 6, "a b " * 4, " x y" * 9, *repetitive_texts(700, 11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in periodic_runs(docs, least_length, least_times).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace(" ", "\x00").split() if w]
        runs = plain_runs(words, least_length, least_times)
        assert [tuple(r) for r in got[i].runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped).replace("\x00", " ")


def test_long_runs_take_no_square_time(spark):
    texts = ["x " * 1_000_000, "the " + " ".join(f"w{i % 50_001}" for i in range(400_000))]
    rows = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in rows} == {0: [(0, 1_000_000, 1)], 1: [(1, 400_000, 50_001)]}


def test_a_run_must_hold_three_periods(spark):
    with pytest.raises(Exception, match="three times"):
        periodic_runs(spark.createDataFrame([(1, "a a")], "doc_id int, text string"), least_times=2).collect()
