"""Language identification by cross-parsing entropy.

A suffix automaton is built from labelled text of each language. A new text is
parsed against every automaton into longest matches: the more a text is like
the language, the longer the matches and the fewer the phrases. The language
that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kitchenledger.llm.batches import add_columns, code_points

PREDICTED = StructType([StructField("lang_pred", StringType(), False), StructField("score", DoubleType(), False)])
UNKNOWN = "und"
# Letters are dealt to this many symbols, which keeps a to z apart; symbol 0 is any run of other characters.
SYMBOLS = 102
PIECE = 256


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """The symbol of every code point; upper and lower case share one."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = 1 + ord(letter.lower()[0]) % (SYMBOLS - 1)
    return table


def symbols_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts in one run, the number of symbols of each text, and of letters among them."""
    flat, lengths = code_points(texts)
    symbols = letter_symbols()[flat]
    rows = np.repeat(np.arange(len(lengths)), lengths)
    new_text = np.empty(len(rows), bool)
    new_text[:1] = True
    new_text[1:] = rows[1:] != rows[:-1]
    kept = symbols > 0
    kept[1:] |= symbols[:-1] > 0  # one 0 stands for a run of other characters
    kept |= new_text
    letters = np.bincount(rows[symbols > 0], minlength=len(lengths))
    return symbols[kept], np.bincount(rows[kept], minlength=len(lengths)), letters


def suffix_automaton(symbols: bytes) -> np.ndarray:
    """Transition table of the automaton that accepts every substring; 0 is the start and also means no arc."""
    arcs: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new = len(arcs)
        arcs.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in arcs[state]:
            arcs[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = arcs[state][symbol]
            if longest[state] + 1 < longest[target]:
                clone = len(arcs)
                arcs.append(dict(arcs[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = clone
                while state >= 0 and arcs[state].get(symbol) == target:
                    arcs[state][symbol] = clone
                    state = link[state]
                target = clone
            link[new] = target
        last = new
    table = np.zeros((len(arcs), SYMBOLS), np.uint16)
    for state, out in enumerate(arcs):
        for symbol, to in out.items():
            table[state, symbol] = to
    return table


def count_phrases(table: np.ndarray, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The number of longest matches that each piece falls into.

    ``pieces`` holds one piece in each column, the longest first; all advance together.
    """
    flat, start = table.ravel(), table[0]
    state = np.zeros(len(sizes), np.int64)
    phrases = np.ones(len(sizes), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        running = int(np.searchsorted(-sizes, -step))
        symbol = pieces[step, :running]
        to = flat[state[:running] * SYMBOLS + symbol]
        ended = to == 0
        if step:
            phrases[:running] += ended
        state[:running] = np.where(ended, start[symbol], to)
    return phrases


def phrases_per_text(tables: list[np.ndarray], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text under each automaton, and letters of each text.

    Texts are parsed whole, in pieces of 256 symbols; a piece begins a new phrase.
    """
    symbols, lengths, letters = symbols_of(texts)
    per_text = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = np.repeat(np.cumsum(lengths) - lengths, per_text) + number * PIECE
    sizes = np.minimum(PIECE, np.repeat(lengths, per_text) - number * PIECE)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes, owner = begin[order], sizes[order], owner[order]
    padded = np.concatenate([symbols, np.zeros(PIECE, np.uint8)])
    pieces = padded[begin[None, :] + np.arange(PIECE)[:, None]]
    found = [np.bincount(owner, count_phrases(table, pieces, sizes), len(lengths)) for table in tables]
    return np.array(found).reshape(len(tables), len(lengths)), letters


def train_automata(docs: DataFrame, letters: int = 30_000, in_all: int = 300_000) -> dict[str, np.ndarray]:
    """One suffix automaton per value of ``lang``, from a sample of its text.

    The sample is bounded: pieces of 400 characters, chosen by a hash from
    every part of the labelled texts, about ``letters`` characters per language
    and ``in_all`` over all languages together. Copies of a text or piece count
    once; what exceeds the bound is left out in the order of the pieces' hashes.
    Rows without text or language teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = {row.lang: row.n for row in labelled.select("lang", F.xxhash64("text"), F.length("text").alias("size"))
             .distinct().groupBy("lang").agg(F.sum("size").alias("n")).collect()}
    if not sizes:
        return {}
    share = min(letters, in_all // len(sizes))
    chosen = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, share / n)]), F.col("lang"))
    drawn = F.filter(F.sequence(F.lit(0), ((F.length("text") - 1) / 400).cast("int")), lambda i: F.pmod(
        F.xxhash64(F.col("text"), i), F.lit(1_000_000)) < chosen * 1_000_000)
    pieces = labelled.select("lang", "text", F.explode(drawn).alias("i")).select(
        "lang", F.col("text").substr(F.col("i") * 400 + 1, F.lit(400)).alias("piece")).distinct().withColumn("place", F.xxhash64("piece"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        symbols, _, _ = symbols_of(pa.array(group.sort_values(["place", "piece"])["piece"].tolist(), pa.string()))
        table = suffix_automaton(symbols.tobytes()[:32_000])
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "arcs": [table.tobytes()]})

    rows = pieces.groupBy("lang").applyInPandas(build, "lang string, arcs binary").collect()
    return {row.lang: np.frombuffer(row.arcs, np.uint16).reshape(-1, SYMBOLS) for row in sorted(rows)}


def identify_languages(docs: DataFrame, automata: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chance of that language against the others.

    A null text, a text without letters, or any text when nothing was learned
    is ``und`` with score 0. Between equal languages the first by name wins.
    """
    names = np.array([*automata], object)
    shared = docs.sparkSession.sparkContext.broadcast([*automata.values()])

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not len(names):
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        phrases, letters = phrases_per_text(shared.value, texts)
        best = phrases.argmin(0)
        ahead = phrases - phrases.min(0)
        chance = 1 / np.exp2(-ahead).sum(0)
        predicted = np.where(letters > 0, names[best], UNKNOWN)
        return [pa.array(predicted.tolist(), pa.string()), pa.array(np.where(letters > 0, chance, 0.0))]

    return add_columns(docs, "text", PREDICTED, compute, keep)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    automata = train_automata(docs.where(~held_out))
    return identify_languages(docs, automata, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
