"""Byte-level BPE by recursive DuckDB queries inside Spark tasks.

Each task loads the merge table once.  The distinct words of its texts begin as one token for
each byte; a recursive query joins neighbouring tokens with the merge table and contracts
every word's leftmost pair of the lowest rank, until no word has a pair left.  Decoding joins
ids with the vocabulary and puts the bytes together in the order of the tokens.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lineworks.llm.batches import code_points, free_earlier_tasks, text_slices, texts_of

# The split pattern that the rank files of this vocabulary belong to.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 400_000  # a task forgets its words beyond this number
PORTION = 1 << 20  # characters split, or tokens decoded, at once

FIRST = 1 << 16  # character that stands for token 0

# A word is a string with one character for each of its tokens.  The rank and the place of a pair
# make one number, whose minimum is the leftmost pair of the lowest rank.
CONTRACT = f"""
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM words
    UNION
    SELECT word, left(tokens, place - 1) || chr({FIRST} + rank) || substr(tokens, place + 2)
    FROM state JOIN (
        SELECT word, (min(rank::BIGINT << 32 | place) >> 32)::INTEGER AS rank, min(rank::BIGINT << 32 | place) & 4294967295 AS place
        FROM (
            SELECT word, unnest(range(1, len(list))) AS place, unnest(list[:-2]) || unnest(list[2:]) AS pair
            FROM (SELECT word, string_split(tokens, '') AS list FROM state)
        ) JOIN merges USING (pair)
        GROUP BY word
    ) USING (word)
)
SELECT tokens FROM state ORDER BY word
"""

JOIN_BYTES = """
SELECT row, unhex(string_agg(hex, '' ORDER BY place)) AS bytes FROM tokens JOIN vocabulary USING (id) GROUP BY row ORDER BY row
"""


@dataclass
class Vocabulary:
    tokens: pa.Table  # id, hex: the token's bytes
    merges: pa.Table  # pair, rank: every two tokens that make up another one
    bytes: dict[int, int]  # byte -> character of its token


def read_vocabulary(path: str) -> Vocabulary:
    """Load a rank file: lines of a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    merges = [
        (chr(FIRST + ranks[token[:cut]]) + chr(FIRST + ranks[token[cut:]]), rank)
        for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
    ]
    return Vocabulary(
        pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [token.hex() for token in ranks]}),
        pa.table({"pair": pa.array([pair for pair, _ in merges], pa.string()), "rank": pa.array([rank for _, rank in merges], pa.int32())}),
        {i: FIRST + ranks[bytes([i])] for i in range(256)},
    )


def _database(**tables: pa.Table):
    import duckdb

    db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB", "temp_directory": ""})
    for name, table in tables.items():
        db.register("given", table)
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        db.unregister("given")
    return db


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all runs in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordEncoder:
    """Token ids of words, each distinct one encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.bytes, self.db = vocabulary.bytes, _database(merges=vocabulary.merges)
        self.split, self.gap = regex.compile(SPLIT), regex.compile(r"\S(?=\s)")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def words(self, text: str):
        """The text's words in order, split a portion at a time; no word reaches over the start of a gap."""
        start = 0
        while start < len(text):
            gap = self.gap.search(text, start + PORTION)
            end = gap.end() if gap else len(text)
            yield from self.split.findall(text, start, end)
            start = end

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        known, places, upto = self.known, [], [0]
        for text in texts:
            places.append(np.fromiter((known.setdefault(word, len(known)) for word in self.words(text)), np.int32))
            upto.append(upto[-1] + len(places[-1]))
        self._learn(list(islice(known, len(self.starts) - 1, None)))
        places = np.concatenate([np.zeros(0, np.int32), *places])
        sizes = np.diff(self.starts)[places]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spread(self.starts[places], sizes)], np.diff(before[upto])

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        tokens = [word.encode().decode("latin-1").translate(self.bytes) for word in words]
        self.db.register("words", pa.table({"word": np.arange(len(words)), "tokens": tokens}))
        tokens = self.db.sql(CONTRACT).to_arrow_table()["tokens"].combine_chunks()
        self.db.unregister("words")
        ids, starts = code_points(tokens.cast(pa.large_string()))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32) - FIRST])
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])


def _with(docs: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    docs = docs.drop(name)
    return docs, T.StructType([*docs.schema.fields, T.StructField(name, kind)])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``text``; a NULL or empty text has none.

    Special tokens are read as ordinary text.  A column ``ids`` that ``docs`` has is replaced;
    repeated rows are encoded alike.
    """
    docs, schema = _with(docs, "ids", T.ArrayType(T.IntegerType()))

    def run(batches):
        free_earlier_tasks()
        encoder = WordEncoder(vocabulary)
        for batch in text_slices(batches):
            ids, sizes = encoder.encode(texts_of(batch).to_pylist())
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, ids)], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for.

    NULL or empty ``ids`` give no bytes, and so does an id that the vocabulary lacks.  A column
    ``decoded`` that ``docs`` has is replaced.
    """
    docs, schema = _with(docs, "decoded", T.BinaryType())

    def run(batches):
        db = _database(vocabulary=vocabulary.tokens)
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten()
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            found: list[list[bytes]] = [[] for _ in range(len(lists))]
            for start in range(0, len(ids), PORTION):
                part = slice(start, start + PORTION)
                db.register("tokens", pa.table({"row": rows[part], "place": np.arange(len(rows[part])), "id": ids[part]}))
                pieces = db.sql(JOIN_BYTES).to_arrow_table()
                db.unregister("tokens")
                for row, piece in zip(pieces["row"].to_pylist(), pieces["bytes"].to_pylist(), strict=True):
                    found[row].append(piece)
            decoded = pa.array([b"".join(pieces) for pieces in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)
