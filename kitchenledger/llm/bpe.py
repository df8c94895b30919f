"""Byte-pair encoding and decoding by a search over pairs of tokens.

Two tokens can stand side by side in an encoding unless the merges would have
joined them or parts of them otherwise. ``arc`` decides this for one pair from
the merges that made its tokens, at the pair's first use; the answers are kept
in a table. A word is encoded by trying the longest token first and going back
where no token may follow. Only one path leads to its end: its encoding.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from kitchenledger.llm.batches import add_columns, list_array

ENCODED = StructType([StructField("token_ids", ArrayType(IntegerType(), False), False),
                      StructField("decoded", StringType(), False)])
MAX_CACHED = 700_000
WORD_END = "\0"
# str.split() also cuts at these, which are no white space to the vocabulary.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Automaton:
    """Table-driven encoder for a vocabulary with merges and word-end marks."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        model = described["model"]
        self.ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = self.ids[left + right]
            pair = self.ids[left], self.ids[right]
            if token in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.parts[token], self.rank[token], self.merged[pair] = pair, rank, rank
        made = {i: label if len(label) == 1 else label.removesuffix(end) + WORD_END
                for label, i in self.ids.items() if i not in self.parts}
        for token, (left, right) in self.parts.items():
            made[token] = made[left] + made[right]
        self.spelled = {text: token for token, text in made.items()}
        self.length = {token: len(text) for token, text in made.items()}
        # For each token the next shorter one that begins it, and for four letters the longest token with them.
        self.shorter: dict[int, int] = {}
        self.reach: dict[str, int] = {}
        for text, token in self.spelled.items():
            self.reach[text[:4]] = max(self.reach.get(text[:4], 1), len(text))
            for stop in range(len(text) - 1, 0, -1):
                if text[:stop] in self.spelled:
                    self.shorter[token] = self.spelled[text[:stop]]
                    break
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")"
                                           if self.special else r"(?!)")
        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.arcs: dict[tuple[int, int], bool] = {}
        labels = {i: label for label, i in [*self.ids.items(), *self.special.items()]}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())
        self.encoded = _Chunks(self)

    def arc(self, last: int, token: int, before: int) -> bool:
        """Whether ``token`` may follow ``last`` once the merges under rank ``before`` are applied."""
        if self.merged.get((last, token), before) < before:
            return False
        made_last, made = self.rank.get(last, -1), self.rank.get(token, -1)
        if made == made_last == -1:
            return True
        if made > made_last:
            left, right = self.parts[token]
            return not last == left == right and self.arc(last, left, made)
        right = self.parts[last][1]
        return self.arc(right, self.parts[token][0] if last == token else token, made_last)

    def whole(self, token: int) -> bool:
        """Whether the merges turn the token's own characters into this one token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.whole(left) and self.whole(right) and self.arc(left, right, self.rank[token])

    def longest(self, text: str, at: int) -> int | None:
        """The longest token spelled at a position."""
        spelled = self.spelled
        for stop in range(at + self.reach.get(text[at:at + 4], 3), at, -1):
            if (piece := text[at:stop]) in spelled:
                return spelled[piece]
        return None

    def follows(self, last: int, token: int) -> bool:
        """Whether one token may follow another; tested against the merges at its first use. No state precedes a word: -1."""
        known = self.whole(token) and (last < 0 or self.arc(last, token, len(self.merged)))
        self.arcs[last, token] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """The token ids of one pre-split word: the only sequence of tokens that the merges allow.

        Longer arcs are tried first. A position that leads nowhere is not
        entered again, so the work grows with the length of the word.
        """
        text = "".join([self.letters[b] for b in word.encode("utf-8", "surrogatepass")]) + WORD_END
        size, arcs, shorter, length = len(text), self.arcs, self.shorter, self.length
        path: list[int] = []
        dead: set[int] = set()
        at, last, token = 0, -1, self.longest(text, 0)
        while at < size:
            while token is not None and (at + length[token] in dead or not (
                    arcs[last, token] if (last, token) in arcs else self.follows(last, token))):
                token = shorter.get(token)
            if token is not None:
                path.append(token)
                at, last = at + length[token], token
                token = self.longest(text, at)
            else:
                dead.add(at)
                token = path.pop()
                at, last = at - length[token], path[-1] if path else -1
                token = shorter.get(token)
        return path

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids, as packed 32-bit integers, of a stretch of text without white space."""
        ids: list[int] = []
        for piece in self.split_special.split(chunk):
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                # One character at a time, sigma has one lower-case form.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                for word in self.split_words.findall(plain):
                    ids.extend(self.encode_word(word))
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for a null text."""
        chunk_ids = self.encoded
        rows = [b"".join([chunk_ids[c] for c in (WHITE.split(text) if SEPARATORS.search(text) else text.split())])
                if text else b"" for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        return list_array(lengths, pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The arc labels of each row of ids, with a space between tokens."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.labels.take(ids.values)), " ")


class _Chunks(dict):
    """Encodings of the stretches met so far; emptied when it has grown to its bound."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MAX_CACHED:
            self.clear()
        ids = self.automaton.encode_chunk(chunk)
        if len(chunk) < 64:
            self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def compiled(spec: str) -> Automaton:
    """The automaton of a vocabulary, compiled once in each Python process."""
    return Automaton(spec)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, spec: str, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that the ids decode to.

    ``spec`` is the JSON text of a vocabulary file: byte-level BPE with word-end
    marks, lower-cased, white space dropped. A null or empty text has no tokens
    and decodes to ''. Rows are independent: repeated rows stay repeated.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        automaton = compiled(spec)
        ids = automaton.encode(texts)
        return [ids, automaton.decode(ids)]

    return add_columns(docs, column, ENCODED, compute, keep)


def encoding_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Per document: the number of tokens, and SHA-256 digests of its ids and of the decoded text."""
    return encode_texts(docs, spec, keep=["doc_id"]).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
