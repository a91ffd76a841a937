"""Exact, near-duplicate and line removal against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from comarca.llm import simhash
from comarca.llm.components import connected_components
from comarca.llm.exact_dedup import exact_duplicates
from comarca.llm.line_dedup import drop_shared_lines
from comarca.llm.simhash import close_pairs, fingerprint, near_duplicates
from tests.llm.conftest import made_up_texts


def expected_exact(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    return sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)


def test_exact_duplicates_with_and_without_colliding_hashes(spark):
    rows = list(enumerate(made_up_texts(400, 1, "ab \n\t", 7)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for weak in (F.md5, lambda body: (F.length(body) % 3).cast("string")):
        got = exact_duplicates(docs, weak).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == expected_exact(rows)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_close_pairs_are_all_pairs_within_three_bits(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3, 4, 5):
            values.add(v ^ sum(1 << b for b in pick.sample(range(64), bits)))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    for blocks in (None, 4, 6, 7, 10, 12):
        got = close_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), blocks=blocks).collect()
        assert {(r.a, r.b) for r in got} == want and len(got) == len(want) > 100


def test_more_fingerprints_get_a_finer_grid():
    blocks = [simhash.grid_blocks(10**n, 3) for n in range(13)]
    assert blocks == sorted(blocks) and blocks[0] == blocks[5] == 6 and 10 <= blocks[9] <= 14 and blocks[12] <= 32


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (200, 200), (300, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_near_duplicates_follow_links(spark):
    texts = made_up_texts(150, 5, ["red ", "green ", "blue ", "Blue ", "\n"], 6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    prints, label = [fingerprint(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        new = [min(label[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3) for a in prints]
        changed, label = new != label, new
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == [p & (2**64 - 1) for p in prints]


def test_fingerprint_does_not_depend_on_the_window(monkeypatch):
    texts = [" ".join(str(i * i) for i in range(n)) for n in (0, 1, 2, 3, 8, 9, 10, 57)]
    whole = [fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "WINDOW", 7)
    assert [fingerprint(t) for t in texts] == whole


def test_shared_lines_stay_in_one_document(spark):
    pick = random.Random(8)
    # Lines on 2 to 12 sites, so that estimates fall on both sides of the threshold of 6.
    spread = {f"line {n} {i}": pick.sample(range(12), n) for n in range(2, 13) for i in range(4)}
    texts = {site: [line for line, sites in spread.items() if site in sites] + ["", f"own {site}"] for site in range(12)}
    rows = [(site, "\n".join(lines), f"site{site}") for site, lines in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.doc_id: r for r in drop_shared_lines(docs, min_sites=6).collect()}
    for site, lines in texts.items():
        kept = [x for x in lines if len(spread.get(x, [])) < 6 or min(spread[x]) == site]
        assert got[site].text.split("\n") == kept
        assert got[site].n_lines_removed == len(lines) - len(kept)


def test_lines_that_a_document_repeats(spark):
    shared, own = "shared by all", "also shared"
    texts = ["\n".join([shared, "", own, f" {shared} ", own, str(site)]) for site in range(4)]
    docs = spark.createDataFrame([(i, t, f"site{i}") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs, min_sites=4).collect()}
    # Both lines stand on all sites: only the first document keeps them.
    assert got == {0: texts[0], 1: "\n1", 2: "\n2", 3: "\n3"}


def test_shared_passage_mostly_on_one_site(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    sites = ["large"] * 14 + [f"small{i}" for i in range(6)]
    docs = spark.createDataFrame([(i, f"{passage}\n{i}", s) for i, s in enumerate(sites)], "doc_id int, text string, source string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs).collect()}
    assert got == {i: f"{passage}\n0" if i == 0 else str(i) for i in range(20)}


def test_lines_with_other_white_space_around_them(spark):
    texts = ["shared\n\t\n0", "shared\r\n\t\n1", "\tshared\n\t\n2", "\u3000shared\u00a0\n\t\n3"]
    docs = spark.createDataFrame([(i, t, f"site{i}") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs, min_sites=4).collect()}
    assert got == {0: texts[0], 1: "\t\n1", 2: "\t\n2", 3: "\t\n3"}
