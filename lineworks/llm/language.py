"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
reference text.  The language that needs the fewest phrases, relative to what its
own texts need, wins.  A suffix automaton per language finds the phrases in one
pass; the automata are dense tables, so many stretches of text are parsed in step.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.batches import SMALL_SLICE, letter_stream, text_slices, texts_of
from lineworks.llm.sampling import bounded_sample

UNDETERMINED = "und"
SYMBOLS = 64  # in each language: 0 gap between words, 1..60 common letters, 61 its rarer letters, 62 foreign letters, 63 padding
RARE, OTHER, PADDING = SYMBOLS - 3, SYMBOLS - 2, SYMBOLS - 1
BLOCK = 256  # symbols parsed in a row; phrases end at a block's end


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # code point -> number of the letter, 0 for anything else
    alphabets: np.ndarray  # language, number of the letter -> symbol; the last number is padding
    moves: np.ndarray  # (state * SYMBOLS + symbol) -> next state * SYMBOLS * 4 + phrases ended
    roots: np.ndarray  # first state of each language, times SYMBOLS
    usual: np.ndarray  # phrases per symbol in the language's own texts


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Transitions of the automaton of all substrings: rows are states, -1 where none leads on."""
    nexts, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in nexts[at]:
            nexts[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = nexts[at][symbol]
            if length[at] + 1 == length[old]:
                link[new] = old
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                while at >= 0 and nexts[at].get(symbol) == old:
                    nexts[at][symbol] = copy
                    at = link[at]
                link[old] = link[new] = copy
        last = new
    table = np.full((len(nexts), SYMBOLS), -1, np.int32)
    for state, row in enumerate(nexts):
        table[state, list(row)] = list(row.values())
    return table


def _moves(table: np.ndarray, first: int) -> np.ndarray:
    """The automaton as parser moves: where no transition leads on, a phrase ends and the next begins."""
    known = table[0] >= 0
    restart = np.where(known, table[0], 0)
    ended = np.ones(table.shape, np.int32) + ~known  # a symbol never seen is a phrase by itself
    ended[0] -= 1
    to = np.where(table >= 0, table, restart)
    ended[table >= 0] = 0
    to[:, PADDING], ended[:, PADDING], ended[0, PADDING] = 0, 1, 0
    return ((to + first) * SYMBOLS * 4 + ended).astype(np.int32)


def phrase_counts(stream: np.ndarray, starts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column)."""
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK)
    text_of = np.repeat(np.arange(len(sizes)), blocks)
    within = np.arange(len(text_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = starts[text_of] + within * BLOCK
    end = np.minimum(begin + BLOCK, starts[text_of + 1])
    counts = np.zeros((len(model.languages), len(text_of)), np.int32)
    states = np.repeat(model.roots[:, None], len(text_of), axis=1)
    padded = np.append(stream, np.array(model.alphabets.shape[1] - 1, stream.dtype))
    for step in range(BLOCK + 1):  # the padding after the last symbol ends the last phrase
        at = begin + step
        moved = model.moves[states + model.alphabets[:, padded[np.where(at < end, at, len(stream))]]]
        counts += moved & 3
        states = moved >> 2
    return np.stack([np.bincount(text_of, row, len(sizes)) for row in counts], axis=1)


def alphabet(texts: list[str], numbers: dict[str, int]) -> np.ndarray:
    """Symbols of one language for every numbered letter: its common letters are told apart, its rarer ones are alike."""
    symbols = np.full(len(numbers) + 3, OTHER, np.uint8)
    symbols[0], symbols[-1] = 0, PADDING
    common = Counter(c for text in texts for c in text.lower() if c in numbers)
    for symbol, (letter, _) in enumerate(sorted(common.items(), key=lambda x: (-x[1], x[0])), 1):
        symbols[numbers[letter]] = min(symbol, RARE)
    return symbols


def fit(labelled: DataFrame, per_language: int = 200, letters: int = 12_000, passage: int = 1_000) -> LanguageModel:
    """Learn reference texts from ``text, lang, doc_id`` rows.

    The sample is bounded: about ``per_language`` rows per language, of each at
    most ``passage`` characters, and ``letters`` characters in all.  A fifth of
    them is kept back to measure how many phrases the language's own texts need.
    """
    usable = labelled.where(F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(usable, "lang", per_language, "doc_id")
    rows = sample.select("lang", F.substring("text", 1, passage).alias("text"), F.xxhash64("doc_id", "text").alias("at"))
    texts: dict[str, list[str]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r["at"], r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    seen = sorted({c for group in texts.values() for text in group for c in text.lower() if c.isalpha()})
    numbers = {letter: number for number, letter in enumerate(seen, 1)}
    symbols = np.fromiter(((len(seen) + 1) * chr(i).isalpha() for i in range(0x110000)), np.int32, 0x110000)
    for letter, number in numbers.items():
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                symbols[ord(form)] = number
    alphabets = np.array([alphabet(group, numbers) for group in texts.values()], np.uint8).reshape(len(texts), len(seen) + 3)
    tables, held, roots, first = [], [], [], 0
    for group, own in zip(texts.values(), alphabets, strict=True):
        back = group[::5] if len(group) > 1 else group
        learned = [text for i, text in enumerate(group) if i % 5] or group
        stream, _ = letter_stream(pa.array(learned, pa.large_string()), symbols)
        table = suffix_automaton(own[stream[:letters]])
        tables.append(_moves(table, first))
        roots.append(first * SYMBOLS)
        first += len(table)
        held.append(back)
    model = LanguageModel(list(texts), symbols, alphabets, np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32),
                          np.array(roots, np.int32), np.ones(len(texts)))
    for i, back in enumerate(held):
        stream, starts = letter_stream(pa.array(back, pa.large_string()), symbols)
        model.usual[i] = max(phrase_counts(stream, starts, model)[:, i].sum() / len(stream), 1e-3)
    return model


RESULT = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("strangeness", T.DoubleType()),
])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``strangeness`` to ``docs`` from the whole ``text``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is
    NULL or has no letter, or if no language was learned.  ``score`` is the share
    of the winner among all languages when each phrase more halves (by e) a
    language's weight; ties go to the first language in alphabetical order.
    ``strangeness`` is how many phrases the text needs for each that the winner's own
    texts need: near 1 for ordinary text, NULL for ``und``.  Columns of ``docs`` with these
    names are replaced.
    """
    docs = docs.drop(*RESULT.fieldNames())
    schema = T.StructType(docs.schema.fields + RESULT.fields)

    def run(batches):
        for batch in text_slices(batches, limit=SMALL_SLICE):
            stream, starts = letter_stream(texts_of(batch), model.letters)
            letters = np.concatenate([[0], np.cumsum(stream != 0)])[starts]
            known = (np.diff(letters) > 0) & bool(model.languages)
            names = np.full(batch.num_rows, UNDETERMINED, object)
            score, strange = np.zeros(batch.num_rows), np.ones(batch.num_rows)
            if model.languages:
                need = phrase_counts(stream, starts, model) / model.usual
                best = need.min(axis=1)
                names[known] = np.array(model.languages, object)[need.argmin(axis=1)][known]
                score = np.where(known, 1 / np.exp(best[:, None] - need).sum(axis=1), 0.0)
                strange = best / np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(strange, mask=~known)],
                names=schema.fieldNames(),
            )

    return docs.mapInArrow(run, schema)
