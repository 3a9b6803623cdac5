"""Licence lookup by digests of canonical text."""

from __future__ import annotations

import re
import textwrap

from cardwatch.llm.licenses import TEXTS, WORDINGS, find_licenses


def test_spellings_case_and_copyright_lines_do_not_matter(spark):
    mit = TEXTS["MIT"]
    rows = [
        (1, mit),
        (2, mit.upper().replace("COPYRIGHT (C) <YEAR> <COPYRIGHT HOLDERS>", "Copyright 2020 A. Person\n(c) 2021 B. Person")),
        (3, mit.replace("License", "Licence").replace(",", " ;").replace("\n", "\r\n")),
        (4, mit + " One more condition."),
        (5, "Some text.\n  ** licensed under the MIT Licence **\nMore text. All rights reserved. Not alone."),
        (6, "Licensed under CC-BY 4.0"),
        (7, None), (8, ""), (9, "Copyright 2020 A. Person"), (9, "..."),
        (10, "word " * 200_000 + "\nAll rights reserved."),
    ]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, license string, _lines int")
    got = sorted((r.doc_id, r.license, r.noted_licenses) for r in find_licenses(docs).collect())
    assert [g for g in got if g[0] < 7] == [
        (1, "MIT", []), (2, "MIT", []), (3, "MIT", []), (4, None, []), (5, None, ["MIT"]), (6, "CC-BY-4.0", ["CC-BY-4.0"]),
    ]
    assert [g for g in got if g[0] >= 7] == [(7, None, []), (8, None, []), (9, None, []), (9, None, []), (10, None, ["all-rights-reserved"])]
    assert find_licenses(docs.where("false")).count() == 0


def licenses(spark, texts: list[str]) -> list[str | None]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.license for r in find_licenses(docs).orderBy("doc_id").collect()]


def test_whole_licences_with_and_without_headings_and_however_wrapped(spark):
    names = sorted(TEXTS)
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} < set(names)
    bare = ["\n\n".join(part[0] for part in WORDINGS[n][1:]) for n in names]
    paragraphs = ["\n\n".join(" ".join(p.split()) for p in re.split(r"\n\s*\n", TEXTS[n])) for n in names]
    narrow = ["\n\n".join(textwrap.fill(p, 100) for p in t.split("\n\n")) for t in paragraphs]
    for texts in ([TEXTS[n] for n in names], bare, paragraphs, narrow):
        assert licenses(spark, texts) == names
    mit = TEXTS["MIT"].removeprefix("MIT License")
    # The holders are made up for the test.
    bsd = TEXTS["BSD-3-Clause"].replace("name of the copyright holder", "name of Example Inc.").replace("<copyright holders>", "Example Inc.")
    assert licenses(spark, [mit, "The MIT License (MIT)" + mit, bsd, TEXTS["GPL-3.0"] + " One more term."]) == ["MIT", "MIT", "BSD-3-Clause", None]


def test_licences_stored_as_one_line(spark):
    names = sorted(TEXTS)
    # The holder is made up for the test.
    owned = "Copyright (c) 2019, 2020 Example Person <person@example.org>. All rights reserved. "
    whole = [" ".join(TEXTS[n].split()) for n in names]
    bare = [" ".join("\n\n".join(part[0] for part in WORDINGS[n][1:]).split()) for n in names]
    for texts in (whole, [owned + t for t in whole], [owned + t for t in bare]):
        assert licenses(spark, texts) == names
    assert licenses(spark, [owned, owned + "Some other text."]) == [None, None]


def test_any_number_of_holders_and_statements_that_go_on_in_the_next_line(spark):
    # All holders are made up for the test.
    many = " ".join(f"Copyright (c) {1990 + i} Example Person {i} <person{i}@example.org>." for i in range(400))
    wrapped = "Copyright (c) 2020 The Example Project Authors and\nExample Person, 12 Example Street,\nExampletown. All rights reserved.\n\n"
    bodies = {n: "\n\n".join(part[0] for part in WORDINGS[n][1:]) for n in ("MIT", "BSD-3-Clause")}
    party = " and ".join(f"Example Company {i}" for i in range(60))
    bsd = bodies["BSD-3-Clause"].replace("name of the copyright holder", f"name of {party}")
    texts = [first + body for first in (many + " ", wrapped) for body in [*bodies.values(), " ".join(bodies["MIT"].split()), bsd]]
    assert licenses(spark, texts) == ["MIT", "BSD-3-Clause", "MIT", "BSD-3-Clause"] * 2
    assert licenses(spark, [many + " Licensed under the MIT License.", "Copyright 2020 by some people. Licensed under the MIT License."]) == ["MIT"] * 2


def test_other_text_after_a_statement_is_no_licence(spark):
    # The holder is made up for the test.
    story = "Copyright 2020 Example Person. This is a story about a fox. It ran away. "
    texts = [story + "Licensed under the MIT License.", "(c) 2020 Example Person " * 100_000, "A fox. " + "copyright 2020 Example " * 100_000]
    assert licenses(spark, texts) == [None] * 3
