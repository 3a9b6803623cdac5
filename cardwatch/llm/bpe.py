"""Byte-pair encoding and decoding of whole texts with a given word-level vocabulary.

New words of a chunk of documents are put into a trie.  A depth-first walk
carries the encoding's state down the tree: the last token of every prefix, from
which the whole encoding can be read backwards.  Words that begin alike share
their prefixes' states, so each prefix is worked out once.

The last token of a prefix follows from the states above it: it is the token
that ends there and, next to the last token of what lies before it, would not be
merged any other way.  Whether two neighbouring tokens stand as they are is
looked up by applying the merges to just these two, once for each pair.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.text import use_small_batches

# Words kept with their encodings in a Python worker; the cache is emptied beyond that.
CACHED_WORDS = 400_000

ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
# For texts of Latin letters with accents.
ANY_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes single words; built from the JSON text of a ``tokenizers`` BPE file.

    Supported are files whose words end in a suffix (``end_of_word_suffix``), with
    normalisation to NFC and lower case and no decoder of their own.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or parts["decoder"]:
            raise ValueError("a BPE vocabulary with word ends and without a decoder is needed")
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.ids)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        marks = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(marks) + ")") if marks else None
        self.letters = byte_letters()
        self.bytes = {letter: byte for byte, letter in self.letters.items()}
        self.library = Tokenizer.from_str(definition)
        self.stand: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, tuple[str, str, int]] = {
            t: (str(i), t, 1) for t, i in self.special.items()
        }

    def merged(self, symbols: list[str]) -> list[str]:
        """The merges applied to a short list of symbols, best rank first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.end)
        return [*body[:-1], body[-1] + token[len(body) :]] if body else []

    def stands(self, left: str, right: str) -> bool:
        """Whether the merges leave two neighbouring tokens as they are; ``left`` may be empty."""
        if len(self.stand) > 2 * CACHED_WORDS:
            self.stand.clear()
        tokens = [left, right] if left else [right]
        known = self.stand[left, right] = self.merged(self.symbols(left) + self.symbols(right)) == tokens
        return known

    def last_token(self, prefix: str, last: list[str], suffix: str = "") -> str:
        """The last token of ``prefix``, given those of all shorter prefixes by their length."""
        ids, stand, size = self.ids, self.stand, len(prefix)
        for start in range(size - self.longest if size > self.longest else 0, size):
            token = prefix[start:] + suffix
            if token in ids:
                known = stand.get((last[start], token))
                if known or known is None and self.stands(last[start], token):
                    return token
        raise ValueError(f"no token ends {prefix!r}")

    def learn(self, words: set[str]) -> None:
        """Add the encodings of ``words`` to the cache by one walk over their trie."""
        root: dict = {}
        for word in words:
            node = root
            for letter in word if word.isascii() and word.isprintable() else map(self.letters.__getitem__, word.encode("utf-8")):
                below = node.get(letter)
                if below is None:
                    below = node[letter] = {}
                node = below
            node[""] = word
        last: list[str] = [""]
        tail, longest = "", self.longest
        walk = [(1, letter, node) for letter, node in root.items()]
        path = [""]
        while walk:
            depth, letter, node = walk.pop()
            del last[depth:], path[depth:]
            # Only as much of the prefix as a token can be long.
            tail = (path[-1] + letter)[-longest:]
            path.append(tail)
            near = last if depth <= longest else last[depth - len(tail) :]
            word = node.pop("", None)
            if word is not None:
                self.keep(word, self.last_token(tail, near, self.end), depth, last)
            if node:
                last.append(self.last_token(tail, near))
                depth += 1
                for letter, below in node.items():
                    walk.append((depth, letter, below))

    def keep(self, word: str, final: str, size: int, last: list[str]) -> None:
        """Read a word's encoding backwards from its final token."""
        tokens = [final]
        at = size - len(final) + len(self.end)
        while at:
            tokens.append(last[at])
            at -= len(last[at])
        tokens.reverse()
        self.cache[word] = (" ".join([str(self.ids[t]) for t in tokens]), " ".join(tokens), len(tokens))

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens in it stay whole."""
        if self.split_special and "<" in text and len(parts := self.split_special.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self.words_between(p))]
        return self.words_between(text)

    def words_between(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        if max(text) < "\u0250":
            return ANY_WORDS.findall(unicodedata.normalize("NFC", text).lower())
        # Which rarer characters are letters depends on the Unicode version, so the library splits them.
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.bytes.__getitem__, w)).decode("utf-8") for w, _ in found]

    def encode(self, texts: list[str]) -> list[tuple[str, str, int]]:
        """For each text: its ids and its tokens, each joined by one space, and their number."""
        split = [self.words(t) for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache = {t: (str(i), t, 1) for t, i in self.special.items()}
        new = set().union(*split) - self.cache.keys()
        if new:
            self.learn(new)
        out = []
        for words in split:
            ids, tokens, counts = zip(*map(self.cache.__getitem__, words), strict=True) if words else ((), (), ())
            out.append((" ".join(ids), " ".join(tokens), sum(counts)))
        return out


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    return WordEncoder(definition)


def encode_documents(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Token ids of whole texts and the texts decoded from them.

    ``definition`` is the JSON text of the vocabulary file.  No tokens are added to
    a text; special tokens that are written in it are encoded as such.

    Returns ``key``, ``ids`` (array, left out unless ``with_ids``), ``decoded``
    (likewise), ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded text in UTF-8).  Null, empty and
    blank texts have no tokens and decode to an empty text.  Repeated rows are
    encoded each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(definition)
    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))

    def run(batches):
        coder = encoder(shared.value)
        for batch in batches:
            keys, texts = batch.column("_id"), batch.column("_text")
            at = 0
            while at < batch.num_rows:
                some, size = [], 0
                while at + len(some) < batch.num_rows and size < 1 << 20:
                    some.append(texts[at + len(some)].as_py() or "")
                    size += len(some[-1])
                coded = coder.encode(some)
                columns = [
                    keys.slice(at, len(some)),
                    pa.array([c[2] for c in coded], pa.int64()),
                    pa.array([hashlib.sha256(c[0].encode()).hexdigest() for c in coded]),
                    pa.array([hashlib.sha256(c[1].encode()).hexdigest() for c in coded]),
                ]
                names = ["_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [
                        pa.array([[int(i) for i in c[0].split()] for c in coded], pa.list_(pa.int32())),
                        pa.array([c[1] for c in coded], pa.string()),
                    ]
                    names += ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(some)

    schema = f"_id {source.schema['_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids array<int>, decoded string"
    return source.mapInArrow(run, schema).withColumnRenamed("_id", key)
