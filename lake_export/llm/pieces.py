"""Encode texts as SentencePiece ids and decode them, by Viterbi search over a trie of pieces."""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices, spans

#: Marks a space inside pieces (U+2581).
MARK = "▁".encode()
#: How far below the rarest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose ids a worker remembers between batches, and the bytes of the longest of them.
REMEMBERED, REMEMBERED_BYTES = 500_000, 64
#: Words from this many bytes on are searched in chunks.
LONG = 8192


class Pieces(NamedTuple):
    """A vocabulary as a double-array trie over bytes.

    From state ``s``, byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``;
    ``piece[t]`` is the id of the piece that ends there, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    longest: int
    units: re.Pattern


def build_trie(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay out ``words`` (text to id) as base, check and piece arrays."""
    children: dict[bytes, list[int]] = defaultdict(list)
    for prefix in {w[:i] for w in words for i in range(1, len(w) + 1)}:
        children[prefix[:-1]].append(prefix[-1])
    size = 256 * 64 + 2 * sum(map(len, children.values()))
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    pending, first, wide = [(0, b"")], 257, 257
    while pending:
        state, prefix = pending.pop()
        piece[state] = words.get(prefix, -1)
        if prefix not in children:
            continue
        edges = np.array(sorted(children[prefix]))
        if wide + 1024 > size or first + 1024 > size:
            base, check, piece = (np.concatenate([a, np.full(size, v, np.int32)])
                                  for a, v in ((base, 0), (check, -1), (piece, -1)))
            free, size = np.concatenate([free, np.ones(size, bool)]), 2 * size
        if len(edges) == 1:  # fills any gap that is left
            while not free[first]:
                first += 1
            tries, fits = np.array([first - edges[0]]), np.array([True])
        else:
            tries = np.arange(wide, wide + 256) - edges[0]
            fits = free[tries[:, None] + edges].all(axis=1)
            while not fits.any():
                wide += 64
                tries = np.arange(wide, wide + 256) - edges[0]
                fits = free[tries[:, None] + edges].all(axis=1)
        base[state] = tries[fits.argmax()]
        targets = base[state] + edges
        free[targets], check[targets] = False, state
        pending += [(int(t), prefix + bytes([e])) for t, e in zip(targets, edges)]
    return base, check, piece


def unit_pattern(words: list[bytes]) -> re.Pattern:
    """Matches the units that a text can be cut into without cutting any piece of ``words``.

    A unit is a run of spaces with the word after it. ASCII marks that no piece joins to the
    letter before them open a unit of their own, and marks without longer pieces stand alone,
    so "end", "end." and "end," share the work for "end".
    """
    joined = {pair for w in words for pair in zip(w.replace(MARK, b" "), w.replace(MARK, b" ")[1:])}
    marks = {b for b in range(128) if not bytes([b]).isalnum()} - {ord(" ")}
    alone = marks - {b for pair in joined for b in pair}
    tied = {a for a, b in joined if b in marks} - marks - {ord(" ")}

    def any_of(found: set[int]) -> bytes:
        return b"".join(b"\\x%02x" % b for b in sorted(found)) or rb"\xff"  # a byte that no text has

    opened = b"[%s]+[^ %s]*" % (any_of(marks - alone), any_of(marks))
    return re.compile(b" *(?:[%s]+|%s|[^ %s]+)(?:(?<=[%s])%s)*| +" % (
        any_of(alone), opened, any_of(marks), any_of(tied), opened))


def load_pieces(path: str) -> Pieces:
    """Read the vocabulary of a SentencePiece model with byte pieces.

    A unigram model's own log scores are used. A BPE model stores merge ranks (whole
    numbers from 0 down) instead; Zipf's law turns those into log frequencies.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(i).encode() for i in ids]
    scores = np.array([model.get_score(i) for i in ids], np.float32)
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError(f"{path} has no byte pieces")
    if any(MARK in texts[i].lstrip(MARK) for i in plain):
        raise ValueError(f"{path} has pieces that span words")
    if all(float(scores[i]).is_integer() for i in plain):
        scores[plain] = [-math.log(2 - scores[i]) for i in plain]
    trie = build_trie({texts[i]: i for i in plain})
    shown = [b"" if model.is_control(i) else texts[i].replace(MARK, b" ") for i in ids]
    for byte, i in enumerate(byte_ids):
        shown[i] = bytes([byte])
    others = np.ones(len(texts), bool)
    others[plain] = False
    scores[others] = scores[plain].min() - UNKNOWN_PENALTY
    words = [texts[i] for i in plain]
    return Pieces(*trie, scores, shown, byte_ids, max(map(len, words)), unit_pattern(words))


#: Stands for a marker character that a text itself contains; no UTF-8 text has this byte.
OWN_MARK = b"\xf8"
#: Bytes of the character that starts with a given byte.
CHAR_BYTES = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 8 + [1] * 8, np.int32)
UNKNOWN = -2


def search(units: list[bytes], pieces: Pieces, exact: type = np.float32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Viterbi tables of all units, searched side by side, with a row for each byte and a column for each unit.

    ``best[i]`` is the best score of a split that ends at byte ``i``; ``last[i]`` and ``step[i]`` are
    the id and length of its last piece. From every byte, all units walk the trie together and improve
    the ends they reach. A character without a piece of its own costs the unknown score.
    """
    lengths = np.array([len(u) for u in units], np.int32)
    longest = int(lengths.max())
    texts = np.frombuffer(b"".join(u.ljust(longest, b"\0") for u in units), np.uint8).reshape(-1, longest).T.copy()
    best = np.full((longest + 1, len(units)), -np.inf, exact)
    best[0] = 0
    step, last = np.zeros((2, longest + 1, len(units)), np.int32)
    unknown = np.float32(pieces.scores.min())
    for start in range(longest):
        every = np.flatnonzero((lengths > start) & (best[start] > -np.inf))
        width = np.minimum(CHAR_BYTES[texts[start, every]], lengths[every] - start)
        single = np.zeros(len(units), bool)
        at, state, wide = every, np.zeros(len(every), np.int32), width
        for end in range(start + 1, min(start + pieces.longest, longest) + 1):
            target = pieces.base[state] + texts[end - 1, at]
            on = (pieces.check[target] == state) & (lengths[at] >= end)
            at, state, wide = at[on], target[on], wide[on]
            if not len(at):
                break
            piece = pieces.piece[state]
            whole = piece >= 0
            ids, to = piece[whole], at[whole]
            single[to[wide[whole] == end - start]] = True
            score = best[start, to] + pieces.scores[ids]
            more = score > best[end, to]
            to = to[more]
            best[end, to], last[end, to], step[end, to] = score[more], ids[more], end - start
        lone = ~single[every]
        to, width = every[lone], width[lone]
        score = best[start, to] + unknown
        more = score > best[start + width, to]
        to, width = to[more], width[more]
        best[start + width, to], last[start + width, to], step[start + width, to] = score[more], UNKNOWN, width
    return best, last, step


def best_paths(units: list[bytes], pieces: Pieces) -> list[bytes]:
    """The packed ids of the highest-scoring split of each unit; characters without a piece become byte ids."""
    _, last, step = search(units, pieces)
    lengths = np.array([len(u) for u in units], np.int32)
    at, end, found = np.arange(len(units)), lengths, []
    while len(at):
        found.append((at, last[end, at]))
        end = end - step[end, at]
        at, end = at[end > 0], end[end > 0]
    rows, ids = (np.concatenate(x) for x in zip(*reversed(found)))
    packed = ids[np.argsort(rows, kind="stable")].tobytes()
    ends = (4 * np.cumsum(np.bincount(rows))).tolist()
    paths = [packed[i:j] for i, j in zip([0, *ends], ends)]
    for i in np.unique(rows[ids == UNKNOWN]).tolist():
        paths[i] = path_with_bytes(units[i], last[:, i].tolist(), step[:, i].tolist(), pieces)
    return paths


def path_with_bytes(unit: bytes, ids: list[int], steps: list[int], pieces: Pieces) -> bytes:
    """The packed ids of a unit that has characters without a piece."""
    path, end = [], len(unit)
    while end:
        start = end - steps[end]
        if ids[end] == UNKNOWN:
            char = unit[start:end].replace(OWN_MARK, MARK)
            path += pieces.byte_ids[list(reversed(char))].tolist()
        else:
            path.append(ids[end])
        end = start
    return np.array(path[::-1], np.int32).tobytes()


def meeting_point(left: np.ndarray, right: np.ndarray, span: int) -> int | None:
    """The first byte from which on two searches of the same bytes make the same choices.

    A choice depends on the scores of the last ``span`` bytes. Where those differ by one
    constant all along, it is the same in both searches, and so are all that follow.
    """
    here, there = np.isfinite(left), np.isfinite(right)
    gap = np.where(here & there, left, 0) - np.where(here & there, right, 0)
    known = np.maximum.accumulate(np.where(here & there, np.arange(len(gap)), 0))
    gap = gap[known]
    breaks = (here != there) | (np.abs(np.diff(gap, prepend=np.inf)) > 1e-6)
    since = np.arange(len(gap)) - np.maximum.accumulate(np.where(breaks, np.arange(len(gap)), 0))
    met = np.flatnonzero((since > span) & here)
    return int(met[0]) if len(met) else None


def search_alone(unit: bytes, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tables of ``search`` for a single unit, byte by byte: slower than many units side by side, but
    far quicker than one of them."""
    base, check, piece, scores = (x.tolist() for x in (pieces.base, pieces.check, pieces.piece, pieces.scores))
    n, unknown = len(unit), float(pieces.scores.min())
    best, last, step = array("d", [-math.inf]) * (n + 1), array("i", [0]) * (n + 1), array("i", [0]) * (n + 1)
    best[0] = 0.0
    for start in range(n):
        before = best[start]
        if before == -math.inf:
            continue
        state, alone, width = 0, False, min(int(CHAR_BYTES[unit[start]]), n - start)
        for end in range(start + 1, min(start + pieces.longest, n) + 1):
            target = base[state] + unit[end - 1]
            if check[target] != state:
                break
            state = target
            if piece[state] >= 0:
                alone = alone or end - start == width
                score = before + scores[piece[state]]
                if score > best[end]:
                    best[end], last[end], step[end] = score, piece[state], end - start
        if not alone and before + unknown > best[start + width]:
            best[start + width], last[start + width], step[start + width] = before + unknown, UNKNOWN, width
    return np.array(best), np.array(last), np.array(step)


def long_path(unit: bytes, pieces: Pieces, chunk: int = LONG // 2) -> bytes:
    """The packed ids of a long unit, whose chunks are searched side by side.

    Each chunk runs on into the next until both make the same choices; the split then changes from
    one to the other without loss. Where two chunks never agree, as in a run of one character, the
    unit is searched as a whole.
    """
    overlap, starts = chunk // 4 + 2 * pieces.longest, [0]
    while starts[-1] + chunk + overlap < len(unit):
        start = starts[-1] + chunk
        while unit[start] & 0xC0 == 0x80:  # inside a character
            start += 1
        starts.append(start)
    stops = [start + overlap for start in starts[1:]] + [len(unit)]
    tables = []
    for i in range(0, len(starts), 256):
        tables += zip(*(list(x.T) for x in search([unit[a:b] for a, b in zip(starts[i:i + 256], stops[i:i + 256])], pieces, np.float64)))
    meets = [0]
    for (left, *_), (right, *_), a, b, stop in zip(tables, tables[1:], starts, starts[1:], stops):
        met = meeting_point(left[b - a:stop - a - 3], right[:stop - b - 3], pieces.longest)
        if met is None:
            tables, starts, meets = [search_alone(unit, pieces)], [0], [0]
            break
        meets.append(b + met)
    path, end = [], len(unit)
    for (_, last, step), start, meet in zip(reversed(tables), reversed(starts), reversed(meets)):
        ids, steps = last.tolist(), step.tolist()
        while end > meet:
            piece, size = ids[end - start], steps[end - start]
            if piece == UNKNOWN:
                path += pieces.byte_ids[list(reversed(unit[end - size:end].replace(OWN_MARK, MARK)))].tolist()
            else:
                path.append(piece)
            end -= size
    return np.array(path[::-1], np.int32).tobytes()


def encode_texts(texts: list[bytes], pieces: Pieces, known: dict[bytes, bytes]) -> list[np.ndarray]:
    """Ids of each text. ``known`` remembers short units as packed ids and is emptied when full."""
    split = [pieces.units.findall(b" " + t.replace(MARK, OWN_MARK)) if t else [] for t in texts]
    new = sorted({u for units in split for u in units}.difference(known), key=len)
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = sorted({u for units in split for u in units}, key=len)
    while new and len(new[-1]) >= LONG:
        unit = new.pop()
        known[unit] = long_path(unit.replace(b" ", MARK), pieces)
    start = 0
    while start < len(new):
        stop = start + 1
        while stop < len(new) and stop - start < 20_000 and len(new[stop]) <= len(new[start]) + 8:
            stop += 1
        marked = [u.replace(b" ", MARK) for u in new[start:stop]]
        known.update(zip(new[start:stop], best_paths(marked, pieces)))
        start = stop
    found = [np.frombuffer(b"".join(map(known.__getitem__, units)), np.int32) for units in split]
    for unit in {u for units in split for u in units if len(u) > REMEMBERED_BYTES}:
        del known[unit]
    return found


def decode_ids(ids: list[int], pieces: Pieces) -> str:
    """The text of a list of ids, without the space that encoding puts in front."""
    return b"".join(map(pieces.texts.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


def encode_batches(batches: Iterator[pa.Array], pieces: Pieces) -> Iterator[pa.Array]:
    """Ids of all texts in ``batches``, given out slice by slice, so that only one slice's ids are held at a time."""
    known: dict[bytes, bytes] = {}
    for batch in batches:
        for texts in slices(batch):
            found = encode_texts(texts, pieces, known)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))


def decode_batches(batches: Iterator[pa.Array], pieces: Pieces) -> Iterator[pa.Array]:
    """Texts of all lists of ids in ``batches``, given out slice by slice; null lists give null."""
    for batch in batches:
        sizes = 4 * pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        for start, stop in spans(sizes):
            rows = (batch.slice(i, 1) for i in range(start, stop))
            yield pa.array([None if row.null_count else decode_ids(row.flatten().to_numpy().tolist(), pieces)
                            for row in rows], pa.string())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` (array<int>): each whole text in the pieces of a SentencePiece model.

    Finds the split with the highest sum of log scores. Characters outside the vocabulary,
    and marker characters that a text itself contains, become byte pieces, so ``decode``
    gives back the exact text. Null texts stay null, empty ones give an empty array. A
    column named ``piece_ids`` is replaced. Only the driver reads ``model_file``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(texts, shared.value)

    return docs.withColumn("piece_ids", F.when(F.col("text").isNotNull(), ids("text")))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``piece_ids``. Null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    @F.arrow_udf("string")
    def text(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decode_batches(ids, shared.value)

    return encoded.withColumn("decoded", text("piece_ids"))
