"""Token counts of a byte-level BPE vocabulary by finite-state transducers.

Two deterministic machines count what the tokenizer would emit, without making
tokens:

* the splitter reads kinds of characters and marks where pieces begin.  Its
  state maps form a small finite monoid, so a text is read in many chunks at
  once; the chunks' maps are then composed by a parallel prefix scan, which
  gives every chunk its entry state.
* the merger reads a piece's bytes, and each transition carries the change in
  the number of tokens.  Its states are compiled from the merge list as they
  are first reached, and all pieces of a block advance together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tidemark.llm.blocks import text_blocks, with_columns
from tidemark.workspace import table_path

CONTEXT_TOKENS = 1024
CHUNK = 512
LOCKSTEP_BYTES = 48
MAX_STATES = 200_000
FEW = 40

# What the splitter reads.  A "last" space stands right before a character that
# is none; an apostrophe before s, t, m, d or re, ve, ll may open a contraction.
LETTER, NUMBER, MARK, SPACES, LAST_BLANK, LAST_OTHER, SHORT, LONG, END = range(9)
# What it remembers: the piece it is in.
CLOSED, LETTERS, NUMBERS, MARKS, BLANK, GAP, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state of the splitter, and whether a piece begins with this character."""
    if symbol in (SHORT, LONG) and state not in (MARKS, BLANK):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    run = {LETTER: LETTERS, NUMBER: NUMBERS, SPACES: GAP}.get(symbol, MARKS)
    if symbol in (LETTER, NUMBER, MARK, SHORT, LONG):
        return run, state not in (run, BLANK)
    if symbol == SPACES:
        return GAP, state != GAP
    return (BLANK if symbol == LAST_BLANK else CLOSED), symbol != END


def _state_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps from entry to exit state that texts can cause: their images, and what they become
    after one more symbol, or after another map.  Map 0 is the identity."""
    maps, after = [tuple(range(8))], []
    for m in maps:  # grows while it is read
        after.append([])
        for symbol in range(9):
            new = tuple(_step(state, symbol)[0] for state in m)
            if new not in maps:
                maps.append(new)
            after[-1].append(maps.index(new))
    joined = [[maps.index(tuple(b[state] for state in a)) for b in maps] for a in maps]
    return np.array(maps, np.uint8), np.array(after, np.uint16), np.array(joined, np.uint16)


_IMAGE, _AFTER, _JOINED = _state_maps()
_BEGINS = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])


def character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space (SPACES) or mark; code point 0x110000 is END.

    The tokenizer library replaces each class by one of its members, so that
    kinds follow its version of Unicode.
    """
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)])
    kinds = np.full(0x110001, MARK, np.uint8)
    for pattern, member, kind in ((r"\p{L}", "a", LETTER), (r"\p{N}", "1", NUMBER), (r"\s", " ", SPACES)):
        replace = normalizers.Replace(Regex(pattern), member).normalize_str
        for first in range(0, len(points), 4096):
            part = points[first : first + 4096]
            text = replace("".join(map(chr, part)))
            kinds[part[np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(member)]] = kind
    kinds[-1] = END
    return kinds


def piece_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin in a run of code points; 0x110000 ends each text."""
    symbols = kinds[points]
    following = np.append(symbols[1:], END)
    last = (symbols == SPACES) & (following != SPACES) & (following != END)
    symbols[last] = np.where(points[last] == 32, LAST_BLANK, LAST_OTHER)
    for at in np.flatnonzero(points == 39):
        two = bytes(min(c, 255) for c in points[at + 1 : at + 3])
        symbols[at] = SHORT if two[:1] in (b"s", b"t", b"m", b"d") else LONG if two in (b"re", b"ve", b"ll") else MARK

    chunks = -(-len(symbols) // CHUNK)
    grid = np.full(chunks * CHUNK, END, np.uint8)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    before = np.empty(grid.shape, np.uint16)  # the map from a chunk's start to just before a character
    now = np.zeros(chunks, np.uint16)
    for i in range(CHUNK):
        before[i] = now
        now = _AFTER[now, grid[i]]
    reach = 1
    while reach < chunks:  # after k rounds, now[i] covers the 2**k chunks that end with i
        now[reach:] = _JOINED[now[:-reach], now[reach:]]
        reach *= 2
    entry = np.append(np.uint8(CLOSED), _IMAGE[now[:-1], CLOSED])
    begins = _BEGINS[_IMAGE[before, entry], grid]
    return np.flatnonzero(begins.T.ravel()[: len(symbols)])


class MergeTransducer:
    """Deterministic transducer from a piece's bytes to its number of tokens.

    The tokens of a text are those of a shorter one plus a last token, and a
    last token is right exactly if it and the one before it stay apart when
    merged alone.  So a state needs to know the open starts: suffixes that may
    still grow into a token, the token before each, and the count up to there.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        coded = lambda token: bytes(letters[c] for c in token)
        self.tokens = {coded(t) for t in model["vocab"] if all(c in letters for c in t)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.pairs = [(coded(a), coded(b)) for a, b in pairs]
        self.ranks = {pair: i for i, pair in enumerate(self.pairs)}
        self.made = {a + b: i for i, (a, b) in enumerate(self.pairs)}
        self.tokens = {t: t for t in self.tokens}  # states share these bytes
        self.prefixes = {t[:i]: self.tokens.get(t[:i], t[:i]) for t in self.tokens for i in range(len(t))}
        self.longer: dict[bytes, list[bytes]] = {}
        for t in self.tokens:
            for i in range(1, len(t)):
                self.longer.setdefault(t[:i], []).append(t)
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.needs: dict[tuple[bytes, bytes], bytes | None] = {}
        self._clear()

    def _clear(self) -> None:
        self.states = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.starts: dict[tuple, tuple] = {}
        # next state * 32 + 16 + emitted tokens; 0 is not compiled yet, and takes no memory
        self.cells = np.zeros((MAX_STATES, 256), np.int32)

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether merging the bytes of two tokens gives just these two.

        Undoes the merges next to the border, latest first; the border falls if
        the two parts beside it would have merged before the one just undone.
        """
        if (known := self.apart.get((a, b))) is None:
            left, right, undone, known = a, b, 1 << 60, True
            while known:
                known = self.ranks.get((left, right), 1 << 60) >= undone
                made = self.made.get(left, -1), self.made.get(right, -1)
                if made == (-1, -1):
                    break
                if made[0] > made[1]:
                    undone, left = made[0], self.pairs[made[0]][1]
                else:  # of equal merges the left one goes first
                    undone, right = made[1] + 1, self.pairs[made[1]][0]
            self.apart[a, b] = known
        return known

    def _needed(self, before: bytes, text: bytes) -> bytes | None:
        """What must be known of the token before an open start: nothing (b"") if every token that
        the start can grow into may follow it; None if none may, and the start is dead.  This
        merges most states.  Starts with many continuations keep the token itself.
        """
        if (before, text) not in self.needs:
            options = self.longer[text]
            known = before
            if len(options) <= FEW:
                apart = {self.stay_apart(before, t) for t in options}
                known = before if len(apart) > 1 else b"" if True in apart else None
            self.needs[before, text] = known
        return self.needs[before, text]

    def _compile(self, state: int, byte: int) -> int:
        """Fill in one transition and return it."""
        last, grown, count = bytes([byte]), [], 0
        token = None
        for text, before, total in self.states[state]:
            text += last
            if token is None and text in self.tokens and (not before or self.stay_apart(before, text)):
                token, count = self.tokens[text], total + 1
            if text in self.longer:
                if before and (before := self._needed(before, text)) is None:
                    continue
                grown.append((self.prefixes[text], before, total))
        new = (*((t, b, n - count) for t, b, n in grown), (b"", token, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            if len(self.states) == len(self.cells):
                self.cells = np.concatenate([self.cells, np.zeros_like(self.cells)])
            self.states.append(tuple(self.starts.setdefault(start, start) for start in new))
        self.cells[state, byte] = cell = self.numbers[new] * 32 + 16 + count
        return cell

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each piece of ``data``."""
        if len(self.states) > MAX_STATES * 3 // 4:
            self._clear()  # compiled anew as needed
        order = np.argsort(np.minimum(sizes, 65535).astype(np.uint16), kind="stable")[::-1]
        at, left = starts[order], sizes[order]
        state, total = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
        active = len(at)
        for i in range(min(LOCKSTEP_BYTES, int(sizes.max(initial=0)))):
            active = int(np.searchsorted(-left[:active], -i, "left"))
            byte = data[at[:active] + i]
            at_cell = state[:active].astype(np.int64) * 256 + byte
            new = self.cells.ravel()[at_cell]
            if not new.all():
                for c in np.unique(at_cell[new == 0]).tolist():
                    self._compile(c >> 8, c & 255)
                new = self.cells.ravel()[at_cell]
            state[:active] = new >> 5
            total[:active] += (new & 31) - 16
        for k in np.flatnonzero(left > LOCKSTEP_BYTES):  # few pieces are this long
            now, more = int(state[k]), 0
            for byte in data[at[k] + LOCKSTEP_BYTES : at[k] + left[k]].tolist():
                cell = int(self.cells[now, byte]) or self._compile(now, byte)
                now, more = cell >> 5, more + (cell & 31) - 16
            total[k] += more
        counts = np.empty_like(total)
        counts[order] = total
        return counts


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer file defines them."""

    def __init__(self, vocabulary: str, kinds: np.ndarray):
        self.merger, self.kinds = MergeTransducer(vocabulary), kinds
        self.special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.finds = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string counts as one and splits the text."""
        parts, owner, totals = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = self.finds.split(text) if any(s in text for s in self.special) else [text]
            totals[i] = len(found) - 1
            parts += found
            owner += [i] * len(found)
        if not any(parts):
            return totals
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths + 1) - 1
        points = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le"), np.uint32).astype(np.int32)
        points[ends] = 0x110000
        begin = piece_starts(points, self.kinds)
        size = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int8)
        size[ends] = 1
        byte = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        data = np.frombuffer("\0".join([*parts, ""]).encode(), np.uint8)
        part = np.searchsorted(ends, begin)
        stop = np.minimum(np.append(begin[1:], len(points)), ends[part])
        counts = self.merger.count(data, byte[begin], byte[stop] - byte[begin])
        totals += np.bincount(np.array(owner)[part], counts, len(texts)).astype(np.int64)
        return totals


_COUNTERS: dict[str, TokenCounter] = {}  # of this Python process; compiled states serve later tasks


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row's whole text; NULL counts as empty.

    Begin, end and added tokens don't count; a special token's string inside a
    text is one token.  Repeated rows and NULL ids are counted like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, character_kinds()))  # a few MB
    vocabulary_hash = sha256(vocabulary.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_hash not in _COUNTERS:
            _COUNTERS[vocabulary_hash] = TokenCounter(*shared.value)
        counter = _COUNTERS[vocabulary_hash]
        for rows, _, offsets in text_blocks(batches):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            yield with_columns(rows, ["doc_id"], n_bytes=np.diff(offsets), n_tokens=counter.count(texts))

    kept = docs.select("doc_id", "text")
    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context of 1,024 tokens."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
