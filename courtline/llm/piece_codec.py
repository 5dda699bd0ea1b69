"""SentencePiece encoding and decoding with a ready-made BPE model.

Words of equal length advance together through a Viterbi pass: at each
character, hashes of the substrings that end there probe the sorted keys of
the model's pieces, and the best piece is stored as a backpointer. For a
merging (BPE) model the best is the one that merging would leave there. Its
segmentation of a prefix never depends on what follows, so a piece can only
end the prefix if merging it together with the piece before leaves both as
they are; exactly one piece does.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import textarrays as T

SPACE = "▁"
#: Characters outside the model have this number plus their code point.
OTHER = 1 << 24
#: Stands before the first character of a word, and is in no piece.
NOTHING = 0x110000
#: Pairs of pieces whose merging is remembered, and words whose pieces are.
PAIRS, WORDS = 1 << 20, 300_000
#: Words over this many characters are encoded in stretches that advance together.
STRETCH = 256
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class Pieces:
    """What encoding needs of a model; its size is that of the model."""

    number: dict[str, int]
    score: dict[str, float]
    raw: list[bytes]
    bytes_at: int
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)
    longest: int = field(init=False)
    pairs: np.ndarray = field(init=False)
    stay: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        """Sort the keys of all pieces that merging leaves whole."""
        texts = {i: p for p, i in self.number.items()}
        self.longest = max(map(len, self.number))
        hashes, ids = [], []
        for length in range(1, self.longest + 1):
            own = [(i, p) for i, p in texts.items() if len(p) == length and self.merged(p) == [p]]
            if own:
                hashes.append(_prefix_hashes(_code_points([p for _, p in own], length))[:, -1])
                ids += [i for i, _ in own]
        hashes = T.mix(np.concatenate(hashes))
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(ids, np.int64)[order]
        self.texts = texts
        self.pairs, self.stay = np.full(PAIRS, -1), np.zeros(PAIRS, bool)

    def merged(self, text: str) -> list[str]:
        """Join the neighbours that make up the piece of the highest score, the
        first such if several, until no neighbours make up one."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            found = [(-score[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def both_stay(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging two pieces' text leaves these two. Answers are kept
        in a table of fixed size, where a new pair may replace another."""
        pair = before << 32 | piece
        slot = (T.mix(pair.astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
        out, new = self.stay[slot], np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            pairs, first, at = np.unique(pair[new], return_index=True, return_inverse=True)
            found = np.array([self._stays(x >> 32, x & 0xFFFFFFFF) for x in pairs.tolist()])
            out[new] = found[at]
            slot = slot[new[first]]
            self.pairs[slot], self.stay[slot] = pairs, found
        return out

    def _stays(self, before: int, piece: int) -> bool:
        if before >= OTHER or piece >= OTHER:
            return True
        a, b = self.texts[before], self.texts[piece]
        return a + b not in self.score and self.merged(a + b) == [a, b]


def load_pieces(path: str) -> Pieces:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    raw = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[1:-1], 16)])
           if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    plain = [i for i in range(n) if not special(i)]
    return Pieces({model.id_to_piece(i): i for i in plain}, {model.id_to_piece(i): model.get_score(i) for i in plain},
                  raw, model.piece_to_id("<0x00>"))


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)


def _prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Fingerprints of all prefixes of each row, the empty one included."""
    out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    np.cumsum(T.mix(points + np.uint64(1)) * T._powers(points.shape[1] + 1)[0][: points.shape[1]], axis=1, out=out[:, 1:])
    return out


def _encode_equal(words: list[str], length: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of some words of one length, and how many each word has."""
    n = len(words)
    last, size = _advance(_code_points(words, length), np.zeros((n, 1), np.int64), pieces)
    found, at, rows = [], np.full(n, length), np.arange(n)
    while len(rows):  # follow the backpointers of all words
        found.append((rows, last[rows, at[rows]]))
        at[rows] -= size[rows, at[rows]]
        rows = rows[at[rows] > 0]
    row, piece = np.concatenate([r for r, _ in found]), np.concatenate([p for _, p in found])
    order = np.lexsort((-np.arange(len(row)), row))
    return piece[order], np.bincount(row, minlength=n)


def _advance(points: np.ndarray, before: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """For each row of characters, the piece that ends at each position and
    its length. ``before`` holds those pieces for the first positions."""
    (n, length), known = points.shape, before.shape[1]
    sums, back = _prefix_hashes(points), T._powers(length + 1)[1]
    last, size = np.zeros((n, length + 1), np.int64), np.zeros((n, length + 1), np.int64)
    last[:, :known] = before
    for end in range(known, length + 1):
        open_rows = np.arange(n)
        for long in range(min(end, pieces.longest), 0, -1):
            begin = end - long
            h = T.mix((sums[open_rows, end] - sums[open_rows, begin]) * back[begin])
            at = np.minimum(np.searchsorted(pieces.keys, h), len(pieces.keys) - 1)
            piece = np.where(pieces.keys[at] == h, pieces.ids[at], -1)
            if long == 1:
                piece = np.where(piece < 0, OTHER + points[open_rows, begin].astype(np.int64), piece)
            good = np.flatnonzero(piece >= 0)
            if begin and long > 1 and len(good):
                good = good[pieces.both_stay(last[open_rows[good], begin], piece[good])]
            last[open_rows[good], end], size[open_rows[good], end] = piece[good], long
            open_rows = np.delete(open_rows, good)
            if not len(open_rows):
                break
    return last, size


def _encode_long(word: str, pieces: Pieces) -> np.ndarray:
    """Pieces of one long word.

    The word is cut into stretches, each read together with the characters
    before it. What a stretch makes of its characters depends on the pieces that
    end at those before it. These are guessed at first, and a stretch is read
    again only while the one before turns out to leave others than assumed.
    Equal stretches after equal pieces are read once.
    """
    context, count = pieces.longest, -(-len(word) // STRETCH)
    points = np.full(context + count * STRETCH, NOTHING, np.uint64)
    points[context:context + len(word)] = _code_points([word], len(word))[0]
    rows = np.lib.stride_tricks.sliding_window_view(points, context + STRETCH)[::STRETCH]
    texts = [row.tobytes() for row in rows]
    alone = (OTHER + rows[:, :context + 1].astype(np.int64))
    alone[:, 1:] = alone[:, :-1].copy()  # position k ends with character k - 1
    known: dict[tuple[bytes, bytes], np.ndarray] = {}
    latest: dict[bytes, np.ndarray] = {}
    wanted = {(text, alone[k].tobytes()): k for k, text in enumerate(texts)}
    while wanted:
        keys, step = list(wanted), max(1, (1 << 20) // (context + STRETCH))
        for first in range(0, len(keys), step):
            own = keys[first:first + step]
            before = np.stack([np.frombuffer(b, np.int64) for _, b in own])
            last, _ = _advance(rows[[wanted[key] for key in own]], before, pieces)
            for key, found in zip(own, last.astype(np.int32)):
                known[key] = latest[key[0]] = found
        wanted, path, before = {}, [], alone[0]
        for k, text in enumerate(texts):
            key = text, before.tobytes()
            if key not in known:
                wanted[key] = k
            path.append(known.get(key, latest[text]))
            before = path[-1][-context - 1:].astype(np.int64)
    last, at, out = np.concatenate([p[context + 1:] for p in path]), len(word), []
    while at:
        out.append(int(last[at - 1]))
        at -= len(pieces.texts[out[-1]]) if out[-1] < OTHER else 1
    return np.array(out[::-1], np.int64)


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all words, one after the other, and how many each
    has. Unknown characters are encoded as their bytes."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    found, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(lengths > STRETCH).tolist():
        found.append(_encode_long(words[i], pieces))
        row.append(np.full(len(found[-1]), i))
    for length in np.unique(lengths[lengths <= STRETCH]).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, (1 << 18) // length)
        for own in np.split(rows, range(step, len(rows), step)):
            ids, counts = _encode_equal([words[i] for i in own.tolist()], length, pieces)
            found.append(ids)
            row.append(np.repeat(own, counts))
    ids, row = np.concatenate(found), np.concatenate(row)
    order = np.argsort(row, kind="stable")
    ids, row = ids[order], row[order]
    if len(other := np.flatnonzero(ids >= OTHER)):
        spelt = [chr(p - OTHER).encode("utf-8", "surrogatepass") for p in ids[other].tolist()]
        size = np.ones(len(ids), np.int64)
        size[other] = [len(x) for x in spelt]
        unknown = np.repeat(ids >= OTHER, size)
        ids, row = np.repeat(ids, size), np.repeat(row, size)
        ids[unknown] = pieces.bytes_at + np.frombuffer(b"".join(spelt), np.uint8).astype(np.int64)
    return ids.astype(np.int32), np.bincount(row, minlength=len(words))


class Known:
    """Words met so far and their pieces, so that each is encoded once."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def add(self, pieces: Pieces) -> None:
        """Encode the words numbered since the last call."""
        ids, counts = encode_words(list(islice(self.number, len(self.counts), None)), pieces)
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        self.begin = np.cumsum(self.counts) - self.counts

    def pieces_of(self, words: np.ndarray) -> np.ndarray:
        n = self.counts[words]
        return self.ids[np.arange(int(n.sum())) + np.repeat(self.begin[words] - (np.cumsum(n) - n), n)]


def _encoded(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    known = Known()
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            known = Known() if len(known.number) > WORDS else known
            number = known.number
            rows = [None if t is None else np.array([number.setdefault(w, len(number)) for w in _WORD.findall(
                SPACE + t.replace(" ", SPACE))] if t else [], np.int64) for t in part["text"].to_pylist()]
            known.add(pieces)
            ids = [None if row is None else known.pieces_of(row) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), part["text"], pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "text", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], raw: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [b"".join(map(raw.__getitem__, x.values.to_numpy().tolist()))[1:].decode("utf-8", "replace")
                 if x.is_valid else None for x in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


ENCODED = "doc_id long, text string, token_ids array<int>"


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode every text whole.

    Returns doc_id, text and token_ids for each row of ``docs``. An empty text
    has no tokens; a missing one has missing tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(pieces)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, model.value), ENCODED)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for."""
    raw = encoded.sparkSession.sparkContext.broadcast(pieces.raw)
    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(lambda batches: _decoded(batches, raw.value), f"{fields}, decoded string")


def token_ids(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_tokens, token_ids and round_trip (whether decoding gives back
    the text) of each row. ``model`` is a file's path; without one, the
    folder in TOKENIZER_DIR is searched for it. One Python process encodes and
    decodes, so the model is in memory once."""
    pieces = docs.sparkSession.sparkContext.broadcast(
        load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    both = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, pieces.value), pieces.value.raw), f"{ENCODED}, decoded string")
    return both.select("doc_id", F.coalesce(F.array_size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids",
                       F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document."""
    return token_ids(spark.read.parquet(f"{folder}/documents.parquet"))
