"""SentencePiece encoding and decoding by batched Viterbi search.

A text is cut at spaces into stretches that no piece crosses.  Distinct stretches
of equal length advance together: at each end position, hashes of the substrings
that end there probe the sorted piece hashes, and the best score with its piece
length is kept as a backpointer.  The result is the segmentation with the highest
total score.  Decoding gives back the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import text
from tripcraft.llm.pieces import SPACE, Pieces, model_path, read_pieces
from tripcraft.session import read_table

BYTE_PENALTY = 10.0  # below the worst piece, for a character spelled in bytes
CELLS = 1 << 20  # characters that advance together at most
_MARK = 0x110000  # a literal space mark in a text: no piece holds it, so it is spelled in bytes and comes back as itself
_SEEN_BITS = 20


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all elements of the ranges ``starts[k] .. starts[k] + sizes[k]``, in order."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Encoder:
    """Highest-scoring segmentation over one vocabulary, whose pieces hold spaces only at their start."""

    def __init__(self, pieces: Pieces):
        self.byte_ids = pieces.byte_ids
        self.longest = max(map(len, pieces.text), default=1)
        self.floor = float(pieces.scores.min(initial=0.0)) - BYTE_PENALTY
        self.lines = not any("\n" in p for p in pieces.text)  # whether a line end ends a stretch too
        codes = np.frombuffer("".join(pieces.text).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p in pieces.text], dtype=np.int64)
        keys = text.SpanHash(codes).plain(np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(keys)
        self.keys, self.scores, self.ids = keys[order], pieces.scores[order], pieces.ids[order]
        self.seen = np.zeros(1 << _SEEN_BITS, dtype=bool)  # spares most substrings the search in the keys
        self.seen[keys >> np.uint64(64 - _SEEN_BITS)] = True

    def _together(self, codes: np.ndarray, spans: text.SpanHash, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of stretches of one length, end to end, and how many each has; ``-1 - code`` is a character to spell."""
        row, at = np.arange(len(starts)), starts[:, None] + np.arange(size + 1)
        sums, back = spans.sums[at], spans.back[at]
        best = np.full((len(starts), size + 1), -np.inf)
        best[:, 0] = 0
        step, piece = np.ones((size + 1, len(starts)), np.int64), np.empty((size + 1, len(starts)), np.int64)
        for end in range(1, size + 1):
            low = max(0, end - self.longest)
            h = ((sums[:, end : end + 1] - sums[:, low:end]) * back[:, low:end]).ravel()
            likely = np.flatnonzero(self.seen[h >> np.uint64(64 - _SEEN_BITS)])
            at = np.minimum(np.searchsorted(self.keys, h[likely]), len(self.keys) - 1)
            hit = self.keys[at] == h[likely]
            likely, at = likely[hit], at[hit]
            total, found = np.full(len(h), -np.inf), np.zeros(len(h), np.int64)
            total[likely] = best[:, low:end].ravel()[likely] + self.scores[at]
            found[likely] = self.ids[at]
            total, found = total.reshape(len(starts), -1), found.reshape(len(starts), -1)
            pick = total.argmax(axis=1)  # of equal scores, the longest last piece
            spelled = best[:, end - 1] + self.floor
            better = total[row, pick] > spelled
            best[:, end] = np.where(better, total[row, pick], spelled)
            step[end] = np.where(better, end - low - pick, 1)
            piece[end] = np.where(better, found[row, pick], -1 - codes[starts + end - 1].astype(np.int64))
        end, count, walked = np.full(len(starts), size), np.zeros(len(starts), np.int64), []
        while (live := end > 0).any():
            walked.append(np.where(live, piece[end, row], 0))
            count += live
            end = np.where(live, end - step[end, row], 0)
        # Walked from the end: entry k of a stretch with n pieces is its piece n - 1 - k.
        place = np.repeat(count, count) - 1 - _spread(np.zeros(len(count), np.int64), count)
        return np.array(walked)[place, np.repeat(row, count)], count

    def _spell(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters to spell by the ids of their bytes; also how many ids each entry became."""
        sizes = np.ones(len(found), np.int64)
        codes, which = np.unique(-1 - found[found < 0], return_inverse=True)
        if not len(codes):
            return found, sizes
        spelled = [(SPACE if c == _MARK else " " if c == ord(SPACE) else chr(c)).encode(errors="replace") for c in codes.tolist()]
        width = np.array([len(b) for b in spelled])
        sizes[found < 0] = width[which]
        out = np.repeat(found, sizes)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)][_spread((np.cumsum(width) - width)[which], width[which])]
        return out, sizes

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; null for null, none for an empty text."""
        shown = [" " + t if t else "" for t in texts]
        codes = np.frombuffer("".join(shown).encode("utf-32-le", errors="replace"), np.uint32).copy()
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in shown], dtype=np.int64)))
        codes[codes == ord(SPACE)] = _MARK
        space, line = codes == 32, (codes == 10) & self.lines
        codes[space] = ord(SPACE)
        new = np.zeros(len(codes) + 1, dtype=bool)
        new[1:-1] = (space[1:] & ~space[:-1]) | (line[:-1] & ~line[1:])
        new[bounds] = True
        edges = np.flatnonzero(new)
        starts, sizes = edges[:-1], np.diff(edges)
        spans = text.SpanHash(codes)
        _, first, which = np.unique(spans(starts, edges[1:]), return_index=True, return_inverse=True)
        order = np.argsort(sizes[first], kind="stable")
        by_size, parts, counts = sizes[first][order], [], []
        at = 0
        while at < len(order):
            size = int(by_size[at])
            end = min(int(np.searchsorted(by_size, size, side="right")), at + max(1, CELLS // (16 * size)))
            ids, count = self._together(codes, spans, starts[first[order[at:end]]], size)
            parts.append(ids)
            counts.append(count)
            at = end
        found, width = self._spell(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        ends = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(np.concatenate(counts)) if counts else []))].astype(np.int64)
        begin, length = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        begin[order], length[order] = ends[:-1], np.diff(ends)
        ids = found[_spread(begin[which], length[which])]
        total = np.concatenate(([0], np.cumsum(length[which])))[np.searchsorted(starts, bounds)].astype(np.int32)
        missing = np.array([t is None for t in texts] + [False])
        return pa.ListArray.from_arrays(pa.array(total, mask=missing), pa.array(ids.astype(np.int32)))


class Decoder:
    """Bytes of every id; ids outside the vocabulary add nothing."""

    def __init__(self, pieces: Pieces):
        parts = dict(zip(pieces.ids.tolist(), (p.replace(SPACE, " ").encode() for p in pieces.text), strict=True))
        parts |= {i: bytes([b]) for b, i in enumerate(pieces.byte_ids.tolist())}
        listed = [parts.get(i, b"") for i in range(max(parts) + 2)]
        self.sizes = np.array([len(p) for p in listed])
        self.starts, self.content = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(listed), np.uint8)

    def decode(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ids = np.where((ids >= 0) & (ids < len(self.sizes)), ids, len(self.sizes) - 1)
        counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        content = self.content[_spread(self.starts[ids], self.sizes[ids])]
        bounds = np.concatenate(([0], np.cumsum(self.sizes[ids])))[np.concatenate(([0], np.cumsum(counts)))]
        data = content.tobytes()
        lead = (bounds[:-1] < bounds[1:]).astype(np.int64)  # the space put before the text
        out = [data[i:j].decode(errors="replace") for i, j in zip((bounds[:-1] + lead).tolist(), bounds[1:].tolist(), strict=True)]
        return pa.array(out, pa.string(), mask=np.array(rows.is_null()))


def encode(column: str, pieces: Pieces, spark: SparkSession) -> Column:
    """Piece ids of a text column; null stays null, an empty text has none."""
    sent = spark.sparkContext.broadcast(pieces)

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(sent.value)
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts], names=["text"])
            parts = [encoder.encode(block.column("text").to_pylist()) for block in text.blocks(iter([whole]), "text")]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(encoded, "array<int>")(column)


def decode(column: str, pieces: Pieces, spark: SparkSession) -> Column:
    """The text of a column of piece ids; null stays null."""
    sent = spark.sparkContext.broadcast(pieces)

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(sent.value)
        for rows in batches:
            parts = [decoder.decode(rows.slice(at, 500)) for at in range(0, len(rows), 500)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(decoded, "string")(column)


def tokenized(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``ids``, ``n_ids`` and ``exact``: whether the ids decode to the very text.

    Columns of these names in ``docs`` are replaced.  Ids are decoded where they were
    made, so a task needs one Python worker and sends no ids back to it.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(sent.value), Decoder(sent.value)
        for texts in batches:
            whole, ids, exact = pa.RecordBatch.from_arrays([texts], names=["text"]), [], []
            for block in text.blocks(iter([whole]), "text"):
                given = block.column("text")
                ids.append(encoder.encode(given.to_pylist()))
                exact.append(pc.equal(decoder.decode(ids[-1]), given.cast(pa.string())).fill_null(True))
            columns = [pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *ids]), pa.concat_arrays([pa.array([], pa.bool_()), *exact])]
            yield pa.StructArray.from_arrays(columns, names=["ids", "exact"])

    rows = docs.drop("ids", "n_ids", "exact").withColumn("ids", F.arrow_udf(checked, "ids array<int>, exact boolean")("text"))
    return rows.withColumn("exact", F.col("ids.exact")).withColumn("ids", F.col("ids.ids")).select(*[c for c in rows.columns if c != "ids"], "ids", F.size("ids").alias("n_ids"), "exact")


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, each checked by decoding it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenized(docs, read_pieces(model_path(model))).select("doc_id", "ids", "n_ids", "exact")
