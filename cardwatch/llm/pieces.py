"""SentencePiece encoding and decoding of whole texts with a given BPE model.

The model merges neighbouring characters best score first.  That is worked out
without queues: an encoding is right exactly when each two neighbouring tokens are
what the merges make of just these two.  So a text is read from the left, taking
the longest token that starts at a position (found by an Aho-Corasick automaton)
and stands next to the token before it.  Where none does, the last token is taken
back and made shorter, and the position is marked so that it is never tried again.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cardwatch.llm.text import use_small_batches

# What stands for a space in pieces.
SPACE = "▁"
# Stretches of text kept with their encodings in a Python worker, and token pairs
# kept with whether they stand; each is emptied beyond that.
CACHED_PARTS, CACHED_PAIRS = 300_000, 600_000
# Ways to cut a text, finest first: runs of Latin letters and of other characters, each with
# the spaces before it; the same without telling letters apart; no cut at all.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PARTS = [
    re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}\n]+)|{SPACE}+|\n"),
    re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"),
    re.compile(r"(?s:.+)"),
]
# Letters encoded at once; one longer text is taken by itself.
CHUNK_LETTERS = 1 << 20


class PieceEncoder:
    """Encodes texts; built from the bytes of a SentencePiece model file.

    Supported are BPE models with byte fallback that leave texts as they are but for
    spaces and one space put before them, and that have no pieces set by hand.
    """

    def __init__(self, definition: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        kinds = model.SentencePiece
        rules = model.normalizer_spec
        plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or not plain
            or not rules.add_dummy_prefix or not rules.escape_whitespaces
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        ):
            raise ValueError("a BPE model with byte fallback, a leading space and no other changes to texts is needed")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.last_byte = max(self.byte_of)
        self.pieces = [p.piece for p in model.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Where no piece reaches over the end of a part, what lies between such ends is encoded by itself.
        self.parts = next(p for p in PARTS if all(p.fullmatch(piece) for piece in self.ids))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}
        self.cache: dict[str, tuple[str, str, int]] = {}

    def merged(self, text: str) -> list[str]:
        """The model's merges applied to a short text: best score first, then leftmost."""
        tokens = list(text)
        while len(tokens) > 1:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in self.scores]
            if not found:
                break
            at = min(found)[1]
            tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
        return tokens

    def stands(self, left: str, right: str) -> bool:
        """Whether the merges leave two neighbouring tokens as they are; ``left`` may be empty."""
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def next_shorter(self, token: str) -> str:
        """The longest token that ``token`` begins with, itself aside; empty if it is one letter."""
        known = self.shorter.get(token)
        if known is None:
            ends = (token[:end] for end in range(len(token) - 1, 1, -1) if token[:end] in self.ids)
            known = self.shorter[token] = next(ends, token[0] if len(token) > 1 else "")
        return known

    def tokens(self, text: str) -> list[str]:
        """The tokens of a text, spaces already replaced."""
        # The automaton reports matches by their ends, so the last one kept for a start is the longest.
        longest = list(text)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece
        pairs, size = self.pairs, len(text)
        failed = bytearray(size // 8 + 1)
        found, at, last, token = [], 0, "", longest[0]
        while at < size:
            while token:
                end = at + len(token)
                if not failed[end >> 3] >> (end & 7) & 1:
                    known = pairs.get((last, token))
                    if known or known is None and self.stands(last, token):
                        break
                token = self.next_shorter(token)
            if token:
                found.append(token)
                at, last = end, token
                token = longest[at] if at < size else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = found.pop()
                at -= len(token)
                last = found[-1] if found else ""
                token = self.next_shorter(token)
        return found

    def learn(self, text: str) -> tuple[str, str, int]:
        """The ids of a stretch of text, joined by commas, what they decode to, and their number."""
        tokens = self.tokens(text)
        ids = [self.ids.get(t) for t in tokens]
        if None in ids:
            # Letters without a piece of their own are written as the pieces of their bytes.
            ids = [i for t in tokens for i in ([self.ids[t]] if t in self.ids else map(self.bytes.__getitem__, t.encode("utf-8")))]
        if len(self.cache) > CACHED_PARTS:
            self.cache.clear()
        known = self.cache[text] = (",".join(map(str, ids)), self.decode(ids), len(ids))
        return known

    def decode(self, ids: list[int]) -> str:
        """The text that pieces and bytes stand for, the space put before a whole text included."""
        pieces = self.pieces
        if min(ids) > self.last_byte:
            return "".join([pieces[i] for i in ids]).replace(SPACE, " ")
        raw = bytearray()
        for i in ids:
            raw += bytes([self.byte_of[i]]) if i in self.byte_of else pieces[i].replace(SPACE, " ").encode("utf-8")
        return raw.decode("utf-8", "replace")

    def encode(self, text: str) -> tuple[str, str, int]:
        """A text's ids joined by commas, the text decoded from them, and their number."""
        if not text:
            return "", "", 0
        cache, learn = self.cache, self.learn
        parts = [cache.get(p) or learn(p) for p in self.parts.findall(SPACE + text.replace(" ", SPACE))]
        ids, decoded, counts = zip(*parts, strict=True)
        # Decoding takes the space away that was put before the text.
        return ",".join(ids), "".join(decoded)[1:], sum(counts)


@lru_cache(maxsize=2)
def encoder(definition: bytes) -> PieceEncoder:
    """One encoder for each model and Python worker."""
    return PieceEncoder(definition)


def encode_pieces(
    docs: DataFrame, definition: bytes, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Piece ids of whole texts and the texts decoded from them.

    ``definition`` holds the bytes of the model file.  No begin or end ids are added;
    such marks written in a text are ordinary text.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded text in UTF-8), and ``with_ids`` also ``ids``
    (array) and ``decoded``.  Null and empty texts have no ids and decode to an empty
    text.  Repeated rows are encoded each, and an empty table gives an empty result.
    Texts of any length are encoded whole.  Other columns are not looked at.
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
                coded, size = [], 0
                while at + len(coded) < batch.num_rows and size < CHUNK_LETTERS:
                    some = texts[at + len(coded)].as_py() or ""
                    size += len(some)
                    ids, decoded, count = coder.encode(some)
                    digests = [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in (ids, decoded)]
                    whole = [list(map(int, ids.split(","))) if ids else [], decoded] if with_ids else []
                    coded.append([count, *digests, *whole])
                columns = [pa.array(c, t) for c, t in zip(zip(*coded, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([keys.slice(at, len(coded)), *columns], names)
                at += len(coded)

    names = ["_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    types = [pa.int64(), pa.string(), pa.string()]
    schema = f"_id {source.schema['_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        names += ["ids", "decoded"]
        types += [pa.list_(pa.int32()), pa.string()]
        schema += ", ids array<int>, decoded string"
    return source.mapInArrow(run, schema).withColumnRenamed("_id", key)
