"""SentencePiece encoding and decoding of whole texts in numpy batches.

Words of equal length advance together through a Viterbi table.  Hashes of
their substrings probe the sorted keys of the vocabulary's pieces.  A piece may
follow another only if merging the two alone leaves them apart; exactly one
path of such pieces spans a word, and it is the one that merging makes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidemark.llm.blocks import text_blocks, with_columns
from tidemark.workspace import table_path

SPACE = "▁"  # stands for a blank inside pieces
BATCH_LENGTH = 48  # longer words are few and go one by one
PAIR_SLOTS = 1 << 22
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def load_pieces(model_file: str) -> tuple[list[str], list[float], list[int]]:
    """Texts and scores of a model's pieces, and the ids of the 256 byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    usable = lambda i: not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    pieces = [model.id_to_piece(i) if usable(i) else "" for i in ids]
    return pieces, [model.get_score(i) for i in ids], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices starts[i] .. starts[i]+sizes[i]-1 for all i, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class PieceCodec:
    """Encodes and decodes with the pieces of one merge model with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        self.ids = {p: i for i, p in enumerate(pieces) if p}
        self.pieces, self.scores = pieces, scores
        self.byte_ids = np.array(byte_ids, np.int32)
        self.ids = {p: i for p, i in self.ids.items() if self._merge(p) == [p]}  # others are never made
        self.longest = max(map(len, self.ids), default=1)
        rng = np.random.default_rng(11)
        self.mix = rng.integers(0, 1 << 63, 0x110000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        texts = list(self.ids)
        flat = self._hashes("".join(texts))
        ends = np.cumsum([len(t) for t in texts])
        keys = flat(ends - [len(t) for t in texts], ends)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([self.ids[t] for t in texts], np.int32)[order]
        self.occupied = np.zeros(1 << 20, bool)  # by a key's first bits; spares most searches
        self.occupied[self.keys >> np.uint64(44)] = True
        self.alone = np.ones(0x110000, bool)  # characters in no longer piece
        for t in texts:
            if len(t) > 1:
                self.alone[[ord(c) for c in t]] = False
        self.pair_keys = np.full(PAIR_SLOTS, -1, np.int64)
        self.pair_apart = np.zeros(PAIR_SLOTS, bool)
        raw = [p.replace(SPACE, " ").encode() for p in pieces]
        for b, i in enumerate(byte_ids):
            raw[i] = bytes([b])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_sizes = np.array([len(r) for r in raw])
        self.raw_starts = np.cumsum(self.raw_sizes) - self.raw_sizes

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours with the best joint score, leftmost first, until none join."""
        parts = list(text)
        while len(parts) > 1:
            joint = [self.scores[i] if (i := self.ids.get(a + b)) is not None else -np.inf for a, b in zip(parts, parts[1:])]
            best = max(range(len(joint)), key=joint.__getitem__)
            if joint[best] == -np.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the pieces stay apart; -1 before a piece is a word's start or an unknown character."""
        pairs = before.astype(np.int64) * len(self.pieces) + piece
        slots = (pairs * 0x9E3779B1 >> 13) & (PAIR_SLOTS - 1)
        apart = self.pair_apart[slots]
        missing = np.flatnonzero((self.pair_keys[slots] != pairs) & (before >= 0))
        if missing.size:
            new, back = np.unique(pairs[missing], return_inverse=True)
            found = np.empty(len(new), bool)
            for k, pair in enumerate(new.tolist()):
                a, b = (self.pieces[i] for i in divmod(pair, len(self.pieces)))
                found[k] = self._merge(a + b) == [a, b]
            apart[missing] = found[back]
            at = (new * 0x9E3779B1 >> 13) & (PAIR_SLOTS - 1)
            at, first = np.unique(at, return_index=True)
            self.pair_keys[at], self.pair_apart[at] = new[first], found[first]
        return apart | (before < 0)

    def _hashes(self, text: str):
        """A function from starts and ends in ``text`` to hashes of the substrings."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.mix[points] * _powers(_BASE, len(points)), dtype=np.uint64)])
        back = _powers(_INVERSE, len(points) + 1)
        return lambda starts, ends: (sums[ends] - sums[starts]) * back[starts]

    def _word(self, word: str) -> list[int]:
        """Pieces of one long word, by the same table without batching."""
        last, size = [-1], [0]
        for end in range(1, len(word) + 1):
            last.append(-1)
            size.append(1)
            for n in range(min(end, self.longest), 0, -1):
                piece = self.ids.get(word[end - n : end])
                if piece is not None and self._apart(np.array([last[end - n]]), np.array([piece]))[0]:
                    last[end], size[end] = piece, n
                    break
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end] if last[end] >= 0 else -1 - ord(word[end - 1]))
            end -= size[end]
        return pieces[::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of the texts, and their piece ids end to end."""
        texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        whole = "".join(texts)
        if not whole:
            return np.zeros(len(texts) + 1, np.int32), np.zeros(0, np.int32)
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        hashes = self._hashes(whole)
        blank, alone = points == ord(SPACE), self.alone[points]
        begins = np.zeros(len(points) + 1, bool)
        begins[1:-1] = (blank[1:] & ~blank[:-1]) | alone[1:] | alone[:-1]
        text_ends = np.cumsum([len(t) for t in texts])
        begins[np.concatenate([[0], text_ends])] = True
        bounds = np.flatnonzero(begins)
        starts, sizes = bounds[:-1], np.diff(bounds)
        _, first, word = np.unique(hashes(starts, bounds[1:]), return_index=True, return_inverse=True)

        # distinct words: a table cell for each of their characters
        starts_of, sizes_of = starts[first], sizes[first]
        cells = np.cumsum(sizes_of) - sizes_of
        at = _ranges(starts_of, sizes_of) + 1  # ends of substrings, in the text
        room = np.arange(len(at)) - np.repeat(cells, sizes_of) + 1  # characters up to there
        found = np.full((len(at), self.longest), -1, np.int32)
        rows = np.flatnonzero(np.repeat(sizes_of, sizes_of) <= BATCH_LENGTH)
        for n in range(1, self.longest + 1):
            rows = rows[room[rows] >= n]
            key = hashes(at[rows] - n, at[rows])
            likely = np.flatnonzero(self.occupied[key >> np.uint64(44)])
            key = key[likely]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[rows[likely], n - 1] = np.where(self.keys[slot] == key, self.key_ids[slot], -1)
        chosen = np.full(len(at), -1, np.int32)
        ends_piece = np.zeros(len(at), bool)
        for size in np.unique(sizes_of[sizes_of <= BATCH_LENGTH]).tolist():
            base = cells[sizes_of == size]
            last = np.full((len(base), size + 1), -1, np.int32)
            back = np.ones((len(base), size + 1), np.int8)
            for end in range(1, size + 1):
                most = min(end, self.longest)
                options = found[base + end - 1, :most]
                before = last[:, end - most : end][:, ::-1]
                fits = options >= 0
                fits[fits] = self._apart(before[fits], options[fits])
                back[:, end] = np.maximum(1, (fits * np.arange(1, most + 1, dtype=np.int8)).max(1))
                pick = back[:, end] - 1
                rows = np.arange(len(base))
                last[:, end] = np.where(fits[rows, pick], options[rows, pick], -1)
            end = np.full(len(base), size)
            rows = np.arange(len(base))
            while rows.size:
                cell = base[rows] + end[rows] - 1
                ends_piece[cell], chosen[cell] = True, last[rows, end[rows]]
                end[rows] -= back[rows, end[rows]]
                rows = rows[end[rows] > 0]
        unknown = ends_piece & (chosen < 0)
        chosen[unknown] = -1 - points[at[unknown] - 1].astype(np.int32)
        for k in np.flatnonzero(sizes_of > BATCH_LENGTH).tolist():
            pieces = self._word(whole[starts_of[k] : starts_of[k] + sizes_of[k]])
            chosen[cells[k] : cells[k] + len(pieces)] = pieces
            ends_piece[cells[k] : cells[k] + len(pieces)] = True

        pieces, owner = chosen[ends_piece], np.repeat(np.arange(len(first)), sizes_of)[ends_piece]
        if (spelled := np.flatnonzero(pieces < 0)).size:  # characters outside the vocabulary become their bytes
            coded = [chr(-1 - p).encode() for p in pieces[spelled].tolist()]
            lengths = np.ones(len(pieces), np.int64)
            lengths[spelled] = [len(c) for c in coded]
            inside = np.repeat(pieces < 0, lengths)
            pieces, owner = np.repeat(pieces, lengths), np.repeat(owner, lengths)
            pieces[inside] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        counts = np.bincount(owner, minlength=len(first))
        ids = pieces[_ranges((np.cumsum(counts) - counts)[word], counts[word])]
        done = np.concatenate([[0], np.cumsum(counts[word])])
        return done[np.searchsorted(starts, np.concatenate([[0], text_ends]))].astype(np.int32), ids

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Texts of piece ids; the blank that encoding puts first is taken off."""
        sizes = self.raw_sizes[ids]
        data = self.raw[_ranges(self.raw_starts[ids], sizes)].tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(at, at[1:])]


_CODECS: dict[tuple, PieceCodec] = {}  # of this Python process, kept for later tasks


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids`` and their ``decoded`` text, in place of any columns of these names.

    NULL and empty texts have no pieces and decode to an empty text.  Decoding
    gives the text back, but for the blank's stand-in sign, which becomes a blank.
    """
    docs = docs.drop("piece_ids", "decoded")
    names = docs.columns
    pieces = load_pieces(model_file)
    key = (len(pieces[0]), hash(tuple(pieces[1])), sum(len(p) for p in pieces[0]), pieces[0][-1])
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary: under a MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODECS:
            _CODECS[key] = PieceCodec(*shared.value)
        codec = _CODECS[key]
        for rows, _, _ in text_blocks(batches):
            offsets, ids = codec.encode([t or "" for t in rows.column("text").to_pylist()])
            yield with_columns(rows, names, piece_ids=pa.ListArray.from_arrays(offsets, ids), decoded=codec.decode(offsets, ids))

    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
