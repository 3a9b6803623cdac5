"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

from xxhash import xxh64_intdigest

from cardwatch.llm.simhash import near_duplicates
from tests.llm.brute import close_pairs, components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    base = [f"word{draw.randrange(500)}" for _ in range(900)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "oNE"), (5, "two words"), (6, "É é"), (7, "é é")]
    for i in range(10, 70):
        text = list(base)
        for _ in range(i % 6):
            text[draw.randrange(900)] = "other"
        rows.append((i, " ".join(text)))
    rows += [(i, "the same text many times over") for i in range(100, 160)]
    rows.append((10, rows[8][1]))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, _bits string, component_id int")
    prints = {k: plain_fingerprint(t) for k, t in rows}
    links = close_pairs(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    roots = components(list(prints), links)
    assert any(prints[a] != prints[b] for a, b in links)
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect())
    assert got == sorted((k, f"{prints[k]:016x}", roots[k]) for k, _ in rows)


def test_odd_distance_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"a b c d{i % 7} e f g h i j k l m n o p") for i in range(40)], "doc_id long, text string")
    prints = {r.doc_id: int(r.fingerprint, 16) for r in near_duplicates(docs).collect()}
    for most in (0, 1, 3):
        roots = components(list(prints), close_pairs(prints, lambda a, b, most=most: (a ^ b).bit_count() <= most))
        assert {r.doc_id: r.component_id for r in near_duplicates(docs, max_bits=most).collect()} == roots
    assert near_duplicates(docs.where("false")).count() == 0
