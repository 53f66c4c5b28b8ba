"""Packing documents into training sequences with a steady mix of sources.

Documents queue by source, in stretches of a fraction of a window.  In every round each
source is credited its share of one window; a stretch leaves its queue in the first round in
which the credit covers it (deficit round-robin), and unused credit stays for the next round.
The stretches in this order form one run of tokens, cut into windows.  Large tables are packed in
groups side by side, each beginning with the credit that the groups before it left.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.batches import SMALL_SLICE, free_earlier_tasks, text_slices, texts_of, words_of
from lineworks.session import scratch_path

WINDOW = 2048
GROUP_TOKENS = 4 << 20
PART_TOKENS = 1 << 18  # longer documents are stored in parts
REMEMBERED = 1 << 18  # units whose ids are kept from slice to slice
STRETCHES = 8  # a window has room for at least so many stretches, whatever the documents' lengths
# Splits lower-cased text like the tokenizer files whose units can be encoded one by one.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words of printable ASCII and Latin-1 letters need no normalisation but lower-casing.
SIMPLE_WORD = r"^[!-~À-ÿ]+$"


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all spans, one span after the other."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


class Encoder:
    """Token ids of texts.

    Where the tokenizer splits texts into units (runs of letters, digits, runs of signs) that it encodes one by
    one, each unit is encoded once and its ids are remembered for later texts.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        added = [token["content"] for token in parts.get("added_tokens") or []]
        self.markers = "|".join(map(re.escape, added))  # found in a text before it is split into units
        self.by_unit = (
            (splits[0].get("pattern") or {}).get("Regex") == WORD_SPLIT
            and parts["model"].get("end_of_word_suffix") == "</w>"
            and not any(re.search(r"\s|^[a-z]*$", token, re.IGNORECASE) for token in added)
        )
        if self.by_unit:
            split, by_bytes = pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.ascii, self.simple = Tokenizer(self.whole.model), Tokenizer(self.whole.model)
            self.ascii.pre_tokenizer = split  # printable ASCII characters stand for their own bytes
            self.simple.pre_tokenizer = pre_tokenizers.Sequence([split, by_bytes])
            vocabulary = self.whole.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more than texts)."""
        if not self.by_unit:
            return self._ids(self.whole, texts)
        rows, words, distinct = words_of(texts)
        if not len(rows):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        units = self._units(distinct)
        coded = pc.list_flatten(units).dictionary_encode()
        places = self._places(coded.dictionary)[coded.indices.to_numpy()]
        size = np.diff(self.starts)[places]
        ids = self.ids[spans(self.starts[places], size)]
        starts = np.concatenate([[0], np.cumsum(size)])[units.offsets.to_numpy()]
        size = np.diff(starts)[words]
        counts = np.bincount(rows, size, len(texts)).astype(np.int64)
        return ids[spans(starts[words], size)], np.concatenate([[0], np.cumsum(counts)])

    def _is_simple(self, words: pa.Array) -> pa.Array:
        simple = pc.match_substring_regex(words, SIMPLE_WORD)
        if self.markers:
            simple = pc.and_not(simple, pc.match_substring_regex(words, self.markers, ignore_case=True))
        return simple

    def _units(self, words: pa.Array) -> pa.Array:
        """The units of each word.  A word that is not simple stays whole."""
        mixed = pc.invert(pc.ascii_is_alpha(words))  # the others are one unit each
        others = words.filter(mixed)
        spaced = pc.ascii_rtrim(pc.replace_substring_regex(pc.utf8_lower(others), WORD_SPLIT, r"\0 "), " ")
        spaced = pc.if_else(self._is_simple(others), spaced, others)
        return pc.split_pattern(pc.replace_with_mask(pc.utf8_lower(words), mixed, spaced), " ")

    def _forget(self) -> None:
        self.known, self.ids, self.starts = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, units: pa.Array) -> np.ndarray:
        """Where distinct units stand among the remembered ones, which new ones join; if they become too many, all older ones go."""
        names = units.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        if len(self.known) + (places < 0).sum() > REMEMBERED:
            self._forget()
            places[:] = -1
        new = places < 0
        if new.any():
            ids, starts = self._encoded(units.filter(pa.array(new)))
            places[new] = len(self.known) + np.arange(new.sum())
            self.known.update(zip(names[new], places[new].tolist(), strict=True))
            self.ids, self.starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        return places

    def _encoded(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units in a row, and where each unit's ids start."""
        simple = self._is_simple(units)
        ascii = pc.and_(simple, pc.string_is_ascii(units))
        begin, size = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        found, total = [], 0
        for tokenizer, chosen in ((self.ascii, ascii), (self.simple, pc.and_not(simple, ascii)), (self.whole, pc.invert(simple))):
            names = units.filter(chosen)
            if tokenizer is self.whole:
                ids, starts = self._ids(tokenizer, names)
            else:  # many units at a time, told apart by the tokens that end them
                names = names.to_numpy(zero_copy_only=False)
                ids, _ = self._ids(tokenizer, pa.array([" ".join(names[i : i + 200]) for i in range(0, len(names), 200)], pa.string()))
                starts = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
            chosen = chosen.to_numpy(zero_copy_only=False)
            begin[chosen], size[chosen] = starts[:-1] + total, np.diff(starts)
            found.append(ids)
            total += len(ids)
        return np.concatenate(found)[spans(begin, size)], np.concatenate([[0], np.cumsum(size)])

    @staticmethod
    def _ids(tokenizer, texts: pa.Array, portion: int = 100) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and where each begins; few at a time, as encodings are many times their ids' size."""
        found = []
        for start in range(0, len(texts), portion):
            encodings = tokenizer.encode_batch_fast(texts.slice(start, portion).to_pylist(), add_special_tokens=False)
            found += [np.array(e.ids, np.uint32) for e in encodings]
        starts = np.cumsum([0, *map(len, found)], dtype=np.int64)
        return np.concatenate([np.zeros(0, np.uint32), *found]), starts


def tokenize(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """``doc_id, source, start, doc_tokens, n, ids`` per part of each document, ``end_id`` closing it.

    ``ids`` holds little-endian unsigned 32-bit numbers, or 16-bit ones if all ids of the
    tokenizer fit.
    """
    kind = np.dtype("<u2" if _largest_id(spec, end_id) < 1 << 16 else "<u4")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, start long, doc_tokens long, n long, ids binary"

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        free_earlier_tasks()
        encoder = Encoder(spec)
        free_earlier_tasks()  # reading the tokenizer's file takes twice what the encoder keeps
        for batch in text_slices(batches, limit=SMALL_SLICE):
            ids, starts = encoder.encode(texts_of(batch))
            sizes = np.diff(starts) + 1
            full = np.full(len(ids) + len(sizes), end_id, kind)
            closing = np.zeros(len(full), bool)
            closing[np.cumsum(sizes) - 1] = True
            full[~closing] = ids
            parts = -(-sizes // PART_TOKENS)
            row = np.repeat(np.arange(len(sizes)), parts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART_TOKENS
            n = np.minimum(sizes[row] - start, PART_TOKENS)
            offsets = np.concatenate([[0], np.cumsum(n)]) * kind.itemsize
            packed = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(full)])
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("source").take(at), pa.array(start), pa.array(sizes[row]), pa.array(n), packed.cast(pa.binary())],
                names=["doc_id", "source", "start", "doc_tokens", "n", "ids"],
            )

    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(run, schema)


def _largest_id(spec: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return max(end_id, Tokenizer.from_str(spec).get_vocab_size(with_added_tokens=True))


def send_order(source: np.ndarray, n: np.ndarray, credit: np.ndarray, share: np.ndarray, window: int) -> np.ndarray:
    """Order in which queued stretches are sent by deficit round-robin.

    ``source`` numbers each stretch's queue, ``credit`` and ``share`` are by queue.  The
    round in which a stretch's turn comes follows from the tokens queued up to it.
    """
    by_queue = np.argsort(source, kind="stable")
    upto = np.cumsum(n[by_queue])
    first = np.searchsorted(source[by_queue], np.arange(len(share)))
    before = np.concatenate([[0], upto])[first]
    upto = upto - before[source[by_queue]]
    queue = source[by_queue]
    turn = np.ceil((upto - credit[queue]) / np.maximum(share[queue] * window, 1e-9))
    return by_queue[np.lexsort((np.arange(len(n)), queue, turn))]


def stretches(n: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows of ``n`` tokens into stretches: row, first token and length of each."""
    parts = -(-n // longest)
    row = np.repeat(np.arange(len(n)), parts)
    first = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
    return row, first, np.minimum(n[row] - first, longest)


def window_edges(total: int, window: int) -> np.ndarray:
    """Sequence borders over a run of tokens: full windows, then powers of two, so nothing is padded."""
    edges = list(range(0, total - total % window + 1, window))
    for power in reversed(range(window.bit_length())):
        if total % window & 1 << power:
            edges.append(edges[-1] + (1 << power))
    return np.array(edges, np.int64)


PIECES = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string{}"


def pack(docs: DataFrame, spec: str, end_id: int, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Cut the documents' tokens into sequences of at most ``window`` (a power of two) tokens.

    Returns one row per piece of a document in a sequence, with the checksum of its ids,
    and with ``with_ids`` the ids themselves.  ``docs`` has ``doc_id, source, text``; ``spec`` is a
    tokenizer file's content.  A NULL or empty text is its closing id alone; NULL is a
    source like others; repeated rows are packed each by itself.  Every source is sent in
    proportion to its tokens, also within a window.  The only sequences under a full window are the last
    few of each group, whose lengths are powers of two.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "tokens")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokenize(docs, spec, end_id).withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    tokens = spark.read.parquet(stored)
    total = tokens.agg(F.sum("n")).first()[0] or 0
    groups = -(-total // GROUP_TOKENS) or 1
    group = F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")
    tokens = tokens.select(group, "*")
    counts = tokens.groupBy("source", "group").agg(F.sum("n").alias("n"))
    # What a source was due before a group, less what it has sent; NULL doc_tokens marks these rows.
    counts = counts.selectExpr("group", "source", "n", "sum(n) over (partition by source) as all", "sum(n) over (partition by source order by group) - n as sent")
    credit = counts.selectExpr("group", "source", f"all * group / {groups} - sent as credit", f"all / {max(total, 1)} as share")
    rows = tokens.unionByName(credit, allowMissingColumns=True)
    kind = np.dtype("<u2" if _largest_id(spec, end_id) < 1 << 16 else "<u4")
    schema = PIECES.format(id_type, ", ids binary" if with_ids else "")

    def run(table: pa.Table) -> pa.Table:
        marks = pc.is_null(table["doc_tokens"])
        queues, table = table.filter(marks), table.filter(pc.invert(marks)).sort_by("row")
        names = {name: i for i, name in enumerate(queues["source"].to_pylist())}
        source = np.array([names[s] for s in table["source"].to_pylist()], np.int64)
        row, first, n = stretches(table["n"].to_numpy(), max(window // STRETCHES, 1))
        order = send_order(source[row], n, queues["credit"].to_numpy(), queues["share"].to_numpy(), window)
        row, first, ends = row[order], first[order], np.cumsum(n[order])
        new = np.append(True, row[1:] != row[:-1])[: len(row)]  # stretches that follow on from the last stay one piece
        row, first, ends = row[new], first[new], ends[np.append(new[1:], True)[: len(row)]]
        edges = window_edges(int(ends[-1]) if len(ends) else 0, window)
        cuts = np.union1d(edges, np.concatenate([[0], ends]))
        begin, length = cuts[:-1], np.diff(cuts)
        doc, sequence = np.searchsorted(ends, begin, "right"), np.searchsorted(edges, begin, "right") - 1
        within = begin - np.concatenate([[0], ends])[doc] + first[doc]
        doc = row[doc]
        ids = table["ids"].to_pylist()
        pieces = [np.frombuffer(ids[d], kind, k, s * kind.itemsize).astype("<u4").tobytes() for d, s, k in zip(doc.tolist(), within.tolist(), length.tolist(), strict=True)]
        at = pa.array(doc)
        columns = [
            table["doc_id"].take(at), pa.array(within + table["start"].to_numpy()[doc]), pa.array(length),
            pa.array([zlib.crc32(p) for p in pieces], pa.int64()), table["doc_tokens"].take(at),
            pa.array(sequence + (queues["group"][0].as_py() << 32)), pa.array(begin - edges[sequence]), table["source"].take(at),
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
        return pa.Table.from_arrays(columns + [pa.array(pieces, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    return rows.groupBy("group").applyInArrow(run, schema)
