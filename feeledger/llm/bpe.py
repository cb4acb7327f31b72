"""Byte-pair encoding and decoding that encodes shared text once.

Texts are cut where a rolling hash of the last bytes says so, so equal passages of
different documents fall into equal chunks and each distinct chunk of a batch is
encoded a single time. A cut may fall inside a token, so the text around each cut is
encoded again: from the last place before it to the first place after it at which the
tokenization of a chunk provably agrees with that of the whole text. The ids are then
exactly those of encoding each whole text.

Such places are where a visible character precedes a blank, or a letter precedes a
full stop, comma or similar. Byte-level BPE splits texts there whatever surrounds them.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from feeledger.llm import text_arrays as ta
from feeledger.llm.chunks import chunk_cuts

#: Distinct short pieces whose ids a Python worker remembers; when full, it forgets those seen least.
REMEMBERED_PIECES = 400_000
#: Pieces encoded in one call; the tokenizer returns about a kilobyte for each.
LEARNED_AT_ONCE = 4096
#: Average distance of chunk cuts in bytes.
CHUNK_BYTES = 1024

BLANKS = ~ta.NOT_BLANK
VISIBLE = ta.byte_class((0x21, 0x7E))
LETTERS = ta.byte_class((0x41, 0x5A), (0x61, 0x7A))
STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:!?)", np.uint8))
#: First bytes of two-byte characters that are no blanks, and of those that are letters.
TWO_BYTE = ta.byte_class((0xC3, 0xDF))
TWO_BYTE_LETTERS = ta.byte_class((0xC3, 0xC9))
#: Second bytes of the multiplication and division signs, which stand among the letters after 0xC3.
SIGNS = ta.byte_class((0x97, 0x97), (0xB7, 0xB7))


def agreement_points(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a token always starts there, whatever text surrounds it."""
    points = np.zeros(len(data), dtype=bool)
    if len(data) < 2:
        return points
    blank, stop, last = BLANKS[data[1:]], STOPS[data[1:]], data[:-1]
    points[1:] = blank & VISIBLE[last] | stop & LETTERS[last]
    wide = last[1:] >= 0x80
    points[2:] |= wide & (blank[1:] & TWO_BYTE[data[:-2]] | stop[1:] & TWO_BYTE_LETTERS[data[:-2]] & ~SIGNS[last[1:]])
    return points


class PieceEncoder:
    """Encodes byte strings, remembering the ids of the short pieces they are made of."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_binary())
        self.seen = np.zeros(0, np.int64)

    def forget(self, room: int) -> None:
        """Make room for new pieces; those that were in most texts lately stay, half of all at most."""
        most = max(min(len(self.seen) // 2, REMEMBERED_PIECES - room), 0)
        common = np.flatnonzero(self.seen > 1)
        kept = np.sort(common[np.argsort(-self.seen[common], kind="stable")[:most]])
        self.pieces, self.ids, self.seen = self.pieces.take(kept), self.ids.take(kept), self.seen[kept] // 2

    def _learn(self, pieces: pa.Array) -> None:
        ids, lengths = [], [np.zeros(1, np.int64)]
        for at in range(0, len(pieces), LEARNED_AT_ONCE):
            texts = pieces[at : at + LEARNED_AT_ONCE].cast(pa.large_string()).to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            lengths.append(np.fromiter(map(len, found), np.int64))
        flat, ends = np.concatenate(ids), np.cumsum(np.concatenate(lengths))
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, ta.pieces(flat.view(np.uint8), ends * 4)])
        self.seen = np.concatenate((self.seen, np.zeros(len(pieces), np.int64)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts between ``offsets``, end to end, and the offsets between texts."""
        starts = agreement_points(data)
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        cuts = np.append(np.flatnonzero(starts), len(data))
        coded = ta.pieces(data, cuts).dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.pieces)
        if places.null_count:
            if len(self.pieces) + places.null_count > REMEMBERED_PIECES:
                self.forget(places.null_count)
                places = pc.index_in(coded.dictionary, value_set=self.pieces)
            # New pieces are put behind the known ones, in their order.
            new, known = places.is_null().to_numpy(zero_copy_only=False), len(self.pieces)
            self._learn(coded.dictionary.filter(pa.array(new)))
            found = places.fill_null(0).to_numpy().copy()
            found[new] = known + np.arange(new.sum())
            places = pa.array(found)
        self.seen[places.to_numpy()] += 1
        ids = places.take(coded.indices)
        ids = self.ids.take(ids)
        if not len(ids):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1] // 4
        flat = np.frombuffer(ids.buffers()[2], np.uint32)[: ends[-1]]
        return flat, ends[np.searchsorted(cuts, offsets)]


_encoders: dict[str, PieceEncoder] = {}


def worker_encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for a tokenizer file; Spark keeps workers between tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_chunked(encoder: PieceEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts: each distinct chunk is encoded once, and the text around cuts anew."""
    data, offsets = ta.text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    agree = agreement_points(data)
    agree[offsets[:-1][offsets[:-1] < len(data)]] = True
    agree = np.append(np.flatnonzero(agree), len(data))
    cut = chunk_cuts(data, CHUNK_BYTES)
    after = np.searchsorted(agree, cut)
    before = np.where(agree[after] == cut, after, after - 1)
    bounds = np.unique(np.concatenate((offsets, agree[after], agree[before])))
    coded = ta.pieces(data, bounds).dictionary_encode()
    once, once_offsets = ta.text_bytes(coded.dictionary.cast(pa.large_string()))
    ids, ends = encoder.encode(once, once_offsets)
    joined = ta.pieces(ids.view(np.uint8), ends * 4).take(coded.indices)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1] // 4
    return np.frombuffer(joined.buffers()[2] or b"", np.uint32)[: ends[-1]], ends[np.searchsorted(bounds, offsets)]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, the ids of each row's whole ``text``, and drop ``text``.

    The ids equal those of the tokenizer file's own library without added special
    tokens; a special token's string inside a text becomes its id, as there. Null and
    empty texts give an empty list. Other columns pass through, but for one already
    named ``token_ids``, which is replaced. Repeated rows stay.
    """
    others = [c for c in docs.columns if c not in ("text", "token_ids")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = encode_chunked(worker_encoder(tokenizer_file), batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists], [*others, "token_ids"])

    schema = docs.select(*others).schema.add("token_ids", ArrayType(IntegerType()))
    return docs.select(*others, "text").mapInArrow(ta.by_slice("text", work), schema)


_vocabularies: dict[str, pa.Array] = {}


def _byte_values() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def vocabulary_bytes(tokenizer_file: str) -> pa.Array:
    """Each id's bytes; ids that the vocabulary skips are empty."""
    if tokenizer_file not in _vocabularies:
        tokenizer, values = Tokenizer.from_file(tokenizer_file), _byte_values()
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        table = [
            added[i] if i in added else bytes(values[c] for c in tokens.get(i, "")) for i in range(max(tokens) + 1)
        ]
        _vocabularies[tokenizer_file] = pa.array(table, pa.large_binary())
    return _vocabularies[tokenizer_file]


def decode_ids(lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
    lists = lists.cast(pa.large_list(pa.int32()))
    ids = lists.flatten()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    if not len(ids):
        return pa.array([""] * len(lists), pa.large_string())
    joined = vocabulary.take(ids)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)
    texts = ta.pieces(data, ends[np.cumsum(np.concatenate(([0], lengths)), dtype=np.int64)])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``token_ids`` with special tokens written out.

    A null list gives an empty text. Other columns pass through, but for one already
    named ``decoded``, which is replaced.
    """
    others = [c for c in encoded.columns if c != "decoded"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = decode_ids(batch.column("token_ids"), vocabulary_bytes(tokenizer_file)).cast(pa.string())
        return pa.RecordBatch.from_arrays([*batch.select(others).columns, texts], [*others, "decoded"])

    schema = encoded.select(*others).schema.add("decoded", "string")
    return encoded.select(*others).mapInArrow(ta.by_slice("token_ids", work), schema)
