"""Licences in documents, found by digests of canonical text.

Known licence texts and notices are reduced to a canonical form -- no case, no
punctuation, no copyright statements, one spelling -- and digested.  A document is
looked up as a whole, and each of its lines as a notice, by equal digests.
"""

from __future__ import annotations

import json
import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words with several spellings, and the one that counts.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "honour": "honor",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "utilisation": "utilization",
    "whilst": "while",
}

# Short notices by which texts name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}

# Whole licence texts by name: for heading, body and the like, the wordings in use; an empty one may be left out.
WORDINGS: dict[str, list[list[str]]] = json.loads(files(__package__).joinpath("license_texts.json").read_text(encoding="utf-8"))
# Each licence in its first wording.
TEXTS = {name: "\n\n".join(part[0] for part in parts) for name, parts in WORDINGS.items()}

# The first three words of every heading and body, and words with which licences go on after a copyright statement.
FIRST_WORDS = sorted({r"\W+".join(re.findall(r"\w+", t.lower())[:3]) for parts in WORDINGS.values() for part in parts for t in part} - {""})
TEXT_OPENINGS = r"\b(?:permission (?:is |to use)|redistribution and use|everyone is permitted|" + "|".join(
    w for w in FIRST_WORDS if not w.startswith("copyright")
) + ")"
# The same for short notices.
OPENINGS = (
    r"(?:" + TEXT_OPENINGS + r"|\b(?:licen[cs]ed|released|distributed) under"
    r"|\bthis (?:work|file|program|library|software) is (?:free|licen[cs]ed|released|distributed|provided))"
)
# Words after "copyright" or "(c)" in running text, where no holder is named.
NO_HOLDER = (
    r"(?:notice|holder|owner|statement|permission|licen[cs]e|law|line|interest|disclaimer|doctrine|treat|patent|resulting"
    r"|the (?:software|library|program|work)|(?:also|and|are|as|if|in|is|like|of|on|or|that|those|to)\b)"
)
NO_NAME = r"(?:representations|(?:a|all|an|any|each|for|if|in|such|the|to|under|you|your)\b(?! (?:author|contributor|copyright)))"
# Holders are names, years, addresses and places to fill in, with few words in lower case between them.
# There may be any number of them, also in further lines, and further statements among them.
BETWEEN_NAMES = (
    r"(?:all|and|authors?|by|c|contributors?|copyright|d[aeiu]|de[nr]|del|developers?|et|al|for|its|la|of|others?|present|project|reserved"
    r"|rights|team|the|v[ao]n)\b"
)
HOLDERS = (
    r"(?:\s*+(?!" + OPENINGS + r")(?:[<\[](?:copyright|full|name|owner|year|yyyy)\b[^<>\[\]\n]*+[>\]]"
    r"|(?:(?-i:(?![^\s\p{L}\p{N}]*+\p{Ll}))|(?=[^\s\p{L}\p{N}]*+" + BETWEEN_NAMES + r")|(?=[^\s@:]++(?:@|://)))\S++))*+\s*+"
)
# A statement at the start of a line, and one within a line, which needs a year.
LEADING = r"^[^\p{L}\p{N}\n]*+(?:copyright\b(?![^\p{L}\p{N}]+" + NO_HOLDER + r")|\(c\)(?!\s*" + NO_NAME + r")|©)"
DATED = r"(?:\bcopyright\s*+(?:\(c\)|©)?|\(c\)|©)(?=[^\p{L}\p{N}\n]*+(?:\d\d|year|yyyy))"
# Holders go if a licence follows; if none does, those within a line stay (the group).
# Holders in unusual writing go up to a whole licence in their line or a notice right after their sentence, else with their line.
COPYRIGHT = (
    r"(?im)\bcopyright\s+\(c\)\s+(?:19yy|<year>)\s+<name\s+of\s+author>"
    r"|(?:" + LEADING + "|" + DATED + ")" + HOLDERS + "(?=" + OPENINGS + ")"
    r"|" + LEADING + r"(?:[^\n.]*?[.\s]*+(?:all rights reserved[.\s]*+)?(?=" + OPENINGS + r")|[^\n]*?(?=" + TEXT_OPENINGS + r")|[^\n]*+$)"
    r"|(" + DATED + HOLDERS + ")"
)
# Where licences name the parties that they protect; what follows without such an end stays.
PARTIES = r"\b(neither the name of|software is provided by|in no event shall) (?:.+? (nor the names|as is|be liable)\b|(.*+))"


def canonical(text: Column) -> Column:
    """Lower-case words of each line with one space around them, without copyright statements; null stays null."""
    plain = F.regexp_replace(text, COPYRIGHT, " $1 ")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}\n]+", " "), F.lit(" "))
    respelled = plain
    for other, word in SPELLINGS.items():
        respelled = F.replace(respelled, F.lit(f" {other} "), F.lit(f" {word} "))
    # Nearly all texts have no such word and are looked at only once.
    return F.when(plain.rlike(f" (?:{'|'.join(SPELLINGS)}) "), respelled).otherwise(plain)


def digest(plain: Column) -> Column:
    """The SHA-256 of a canonical text as a whole; null for a text without words."""
    joined = F.trim(F.regexp_replace(plain, r" *\n[ \n]*", " "))
    joined = F.when(F.contains(joined, F.lit("software is provided by")), F.regexp_replace(joined, PARTIES, "$1 $2$3")).otherwise(joined)
    return F.when(F.length(joined) > 0, F.sha2(joined, 256))


def _known_digests(spark: SparkSession, wordings: list[tuple[str, list[list[str]]]]) -> DataFrame:
    """``text_digest`` and ``license`` for every way to put a text together from the wordings of its parts."""
    listed = pa.table({"license": [n for n, _ in wordings], "parts": pa.array([p for _, p in wordings], pa.list_(pa.list_(pa.string())))})
    plain = F.transform("parts", lambda part: F.transform(part, canonical))
    joined = F.aggregate(
        plain, F.array(F.lit("")),
        lambda done, part: F.flatten(F.transform(done, lambda a: F.transform(part, lambda b: F.concat(a, F.lit("\n"), b)))),
    )
    texts = spark.createDataFrame(listed).select("license", F.explode(F.transform(joined, digest)).alias("text_digest"))
    return texts.where("text_digest IS NOT NULL").groupBy("text_digest").agg(F.min("license").alias("license"))


def find_licenses(
    docs: DataFrame, texts: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The licence that each whole text is, and the licences that its lines name.

    Returns one row per row of ``docs``: ``key``, ``text_digest`` (of the canonical text),
    ``license`` (of a text that is a known licence or notice as a whole, else null) and
    ``noted_licenses``, the names of the notices that stand on a line of their own.
    Null and blank texts, and texts of nothing but copyright statements, have no digest
    and no licence.  Repeated rows are looked up each; other columns are not looked at.

    The known licences are arguments of the call and so few that they are sent to all
    tasks; no document moves.
    """
    notices = NOTICES if notices is None else notices
    wordings = WORDINGS if texts is None else {name: [[t]] for name, t in texts.items()}
    known = _known_digests(docs.sparkSession, [*wordings.items(), *[(name, [some]) for name, some in notices.items()]])
    longest = 2 * max([len(t) for some in notices.values() for t in some], default=0)
    plain = docs.select(F.col(key).alias("_id"), canonical(F.col(text)).alias("_plain"))
    lines = F.filter(F.split("_plain", "\n"), lambda line: F.length(line).between(1, longest))
    looked_up = plain.select(
        "_id", digest(F.col("_plain")).alias("text_digest"),
        F.array_distinct(F.transform(lines, lambda line: F.sha2(F.trim(line), 256))).alias("_lines"),
    )
    named = [
        F.when(F.arrays_overlap("_lines", F.array(*[digest(canonical(F.lit(t))) for t in some])), F.lit(name))
        for name, some in sorted(notices.items()) if some
    ]
    return looked_up.join(F.broadcast(known), "text_digest", "left").select(
        F.col("_id").alias(key), "text_digest", "license",
        F.array_compact(F.coalesce(F.array(*named).cast("array<string>"), F.array().cast("array<string>"))).alias("noted_licenses"),
    )
