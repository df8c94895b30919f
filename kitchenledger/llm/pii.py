"""Personal data in text: fixed patterns, completed by a skip-chain random field.

The patterns find e-mail and IP addresses, card and phone numbers. The random
field labels every token that holds a digit or an @ sign; what a pattern found
is given. Neighbouring tokens share a potential, and so do tokens of one
document that are the same but for punctuation, however far apart: loopy
message passing makes their labels agree. This finds entities again where a
pattern misses their other mentions. Potentials of shapes and neighbours are
learned from what the patterns find in the whole corpus, without such mentions.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from kitchenledger.llm.batches import add_columns, list_array

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
SPAN = StructType([StructField("kind", StringType(), False), StructField("start", IntegerType(), False),
                   StructField("stop", IntegerType(), False), StructField("by_pattern", BooleanType(), False)])
FOUND = StructType([StructField("spans", ArrayType(SPAN, False), False)])

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A failed start inside a run of digits would fail again, so a match starts with its run.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
WHITE = re.compile(r"[\x20\x09-\x0D]")
NOT_DIGIT = re.compile(r"[^0-9]+")
PUNCTUATION = re.compile(r"[\W_]+")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, stop) of all that the patterns find, leftmost first and not overlapping within a kind."""
    found = []
    if "@" in text:
        free = 0
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                found.append((start, 0, match.end()))
                free = match.end()
    if MARKED.search(text):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def marked_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of every token between white space that holds a digit or an @ sign."""
    tokens, stop = [], 0
    while match := MARKED.search(text, stop):
        start = match.start()
        while start > stop and text[start - 1] not in " \t\n\x0b\x0c\r":
            start -= 1
        end = WHITE.search(text, match.end())
        stop = end.start() if end else len(text)
        tokens.append((start, stop))
    return tokens


def shape(token: str) -> int:
    """The observable form of a token as bits: which marks it holds, and how many digits and letters."""
    digits = sum(c in "0123456789" for c in token[:64])
    letters = sum(c.isalpha() for c in token[:64])
    marks = sum(1 << i for i, mark in enumerate("@.-+()=:") if mark in token)
    return marks | min(digits, 31) << 8 | min(letters, 3) << 13 | (token.count(".") == 3) << 15


class Field:
    """The tokens of some documents as one graph: their shapes, labels by pattern, and edges."""

    def __init__(self, texts: list[str | None]):
        self.patterns = [pattern_spans(text) if text else [] for text in texts]
        self.tokens: list[tuple[int, int, int]] = []
        shapes, labels, chain, skip, missed = [], [], [], [], []
        for row, text in enumerate(texts):
            last_of: dict[str, int] = {}
            same: dict[str, list[int]] = {}
            spans, k, before = self.patterns[row], 0, -1
            for start, stop in marked_tokens(text) if text else []:
                node = len(self.tokens)
                self.tokens.append((row, start, stop))
                token = text[start:stop]
                shapes.append(shape(token))
                while k < len(spans) and spans[k][2] <= start:
                    k += 1
                labels.append(spans[k][1] if k < len(spans) and spans[k][0] < stop else OTHER)
                if before == start - 1 and start:
                    chain.append((node - 1, node))
                before = stop
                key = PUNCTUATION.sub("", token[:200]).lower()
                if len(key) > 3:
                    if key in last_of:
                        skip.append((last_of[key], node, len(key)))
                    last_of[key] = node
                    same.setdefault(key, []).append(node)
            for nodes in same.values():
                if any(labels[node] != OTHER for node in nodes):
                    missed += [node for node in nodes if labels[node] == OTHER]
        self.shapes, self.labels = np.array(shapes, np.int64), np.array(labels, np.int64)
        self.chain = np.array(chain, np.int64).reshape(-1, 2)
        skips = np.array(skip, np.int64).reshape(-1, 3)
        self.skip, self.key_sizes = skips[:, :2], skips[:, 2]
        # Tokens that no pattern matched, though it matched the same token elsewhere in the document.
        self.missed = np.zeros(len(labels), bool)
        self.missed[missed] = True


def learn_potentials(docs: DataFrame) -> dict[str, dict[int, list[int]] | np.ndarray]:
    """Counts of labels by token shape, and of label pairs of neighbours, over all documents.

    Unmatched repeats of a matched token are left out: that a pattern misses
    them does not show that they are no personal data. Only the counts reach the
    driver: at most one row per shape and label.
    """
    def run(batches):
        for batch in batches:
            field = Field(batch.column(0).to_pylist())
            clear = ~field.missed
            pairs = field.labels[field.chain[clear[field.chain].all(1)]]
            events = [np.stack([np.zeros_like(field.labels), field.shapes, field.labels])[:, clear],
                      np.stack([np.ones(len(pairs), np.int64), pairs[:, 0], pairs[:, 1]])]
            seen, n = np.unique(np.concatenate(events, 1), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, seen), pa.array(n)], ["sort", "a", "b", "n"])

    counts = (docs.where(F.col("text").rlike("[0-9@]")).select("text")
              .mapInArrow(run, "sort long, a long, b long, n long").groupBy("sort", "a", "b").agg(F.sum("n").alias("n")))
    shapes: dict[int, list[int]] = {}
    pairs = np.ones((OTHER + 1, OTHER + 1))
    for row in counts.collect():
        if row["sort"]:
            pairs[row.a, row.b] += row.n
        else:
            shapes.setdefault(row.a, [0] * (OTHER + 1))[row.b] = row.n
    return {"shapes": shapes, "pairs": pairs}


def marginals(field: Field, learned: dict, rounds: int = 6) -> np.ndarray:
    """The chance of each label for each token, by loopy sum-product message passing.

    Labels by pattern are fixed. Repeats that the patterns missed have at least
    the chances of an unseen shape, whatever the size of the corpus. Equal tokens
    agree the more strongly the longer they are, as short ones are often equal
    by chance.
    """
    table = {s: np.log((np.array(n) + 0.05) / (sum(n) + 0.25)) for s, n in learned["shapes"].items()}
    unseen = np.log(np.array([0.01] * OTHER + [1 - 0.01 * OTHER]))
    local = np.array([table.get(s, unseen) for s in field.shapes.tolist()]).reshape(-1, OTHER + 1)
    local[field.missed] = np.maximum(local[field.missed], unseen)
    given = np.flatnonzero(field.labels != OTHER)
    local[given] = -100.0
    local[given, field.labels[given]] = 0.0
    edges = np.concatenate([field.chain, field.skip])
    if not len(edges):
        return np.exp(local)
    joint = learned["pairs"] / learned["pairs"].sum()
    tie = np.log(joint / (joint.sum(1, keepdims=True) * joint.sum(0, keepdims=True)))
    agree = np.log(10) * np.minimum(field.key_sizes - 3, 10)
    weight = np.concatenate([np.repeat(tie[None], len(field.chain), 0), agree[:, None, None] * np.eye(OTHER + 1)])
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), OTHER + 1))
    for _ in range(rounds):
        belief = local.copy()
        np.add.at(belief, target, messages)
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + weight, axis=1)
        messages = sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)
    belief = local.copy()
    np.add.at(belief, target, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def all_spans(texts: list[str | None], learned: dict, sure: float = 0.9) -> list[list[tuple[int, int, int, bool]]]:
    """(start, kind, stop, by pattern) of each text: what the patterns find and what the field adds.

    The field adds runs of neighbouring tokens that most likely are of one kind,
    touch no pattern's span and hold a token with a chance of at least ``sure``.
    """
    field = Field(texts)
    found = [[(*span, True) for span in spans] for spans in field.patterns]
    if not field.tokens:
        return found
    chances = marginals(field, learned)
    kinds = chances.argmax(1)
    linked = {int(b) for _, b in field.chain}
    added: dict[int, list[list]] = {}
    for node in np.flatnonzero((field.labels == OTHER) & (kinds != OTHER)).tolist():
        row, start, stop = field.tokens[node]
        runs, chance = added.setdefault(row, []), chances[node].max()
        if runs and node in linked and runs[-1][2] == start - 1 and runs[-1][1] == kinds[node]:
            runs[-1][2:] = stop, max(chance, runs[-1][3])
        else:
            runs.append([start, int(kinds[node]), stop, chance])
    for row, runs in added.items():
        for start, kind, stop, chance in runs:
            if chance < sure:
                continue
            while stop > start and not texts[row][stop - 1].isalnum():
                stop -= 1
            while start < stop and not (texts[row][start].isalnum() or texts[row][start] in "+("):
                start += 1
            if start < stop:
                found[row].append((start, kind, stop, False))
        found[row].sort()
    return found


def find_personal_data(docs: DataFrame, learned: dict, keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start, stop (exclusive, in code points) and whether a pattern found it.

    Spans are in order of start, then kind. A null or empty text has none.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = all_spans(texts.to_pylist(), learned)
        flat = [span for row in rows for span in row]
        values = pa.StructArray.from_arrays(
            [pa.array([KINDS[s[1]] for s in flat], pa.string()), pa.array([s[0] for s in flat], pa.int32()),
             pa.array([s[2] for s in flat], pa.int32()), pa.array([s[3] for s in flat], pa.bool_())],
            SPAN.fieldNames())
        return [list_array(np.array([*map(len, rows)], np.int64), values)]

    return add_columns(docs, "text", FOUND, compute, keep)


def redact(docs: DataFrame, learned: dict) -> DataFrame:
    """Replace each span of personal data in ``text`` with its kind in brackets; overlapping spans become one."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        given = texts.to_pylist()
        clean = []
        for text, spans in zip(given, all_spans(given, learned)):
            parts, at = [], 0
            for start, kind, stop, _ in spans:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, stop)
            clean.append("".join(parts) + text[at:] if parts else text)
        return [pa.array(clean, pa.string())]

    return add_columns(docs, "text", StructType([StructField("text", StringType())]), compute).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, a digest of their spans, and all spans."""
    found = find_personal_data(docs, learn_potentials(docs), keep=["doc_id"])
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    number = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[number(kind) for kind in KINDS],
        F.sha2(span_list(by_pattern), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
