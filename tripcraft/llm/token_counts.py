"""Token counts by greedy longest match, in one pass over the bytes of each word.

The vocabulary is a trie over UTF-8 bytes.  Where the next byte leaves the trie,
a failure link says where matching goes on and how many pieces were completed on
the way, so lengths come out without building a piece and without going back.
Distinct words of a block advance together, one byte a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripcraft.llm import text
from tripcraft.llm.pieces import SPACE, model_path, read_pieces
from tripcraft.session import read_table


@dataclass(frozen=True)
class Automaton:
    """Trie edges sorted by ``node * 256 + byte``; per node: failure link, pieces popped by it, pieces left at a word's end."""

    edges: np.ndarray
    targets: np.ndarray
    fail: np.ndarray
    popped: np.ndarray
    rest: np.ndarray
    start: int
    start_popped: int

    @staticmethod
    def build(pieces: Iterator[str]) -> Automaton:
        """Every single byte is a piece too, so any text can be matched."""
        children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in [bytes([b]) for b in range(256)] + [p.encode() for p in pieces]:
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][b]
            final[node] = node > 0
        fail, popped, rest = [0] * len(children), [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for b, node in children[parent].items():
                    below.append(node)
                    if final[node]:
                        fail[node], popped[node] = 0, 1
                    else:
                        at, n = fail[parent], popped[parent]
                        while b not in children[at]:
                            at, n = fail[at], n + popped[at]
                        fail[node], popped[node] = children[at][b], n
                    rest[node] = popped[node] + rest[fail[node]]
            level = below
        start, n = 0, 0
        for b in SPACE.encode():
            while b not in children[start]:
                start, n = fail[start], n + popped[start]
            start = children[start][b]
        keys = np.array([(node << 8 | b, child) for node, own in enumerate(children) for b, child in own.items()], dtype=np.int64)
        keys = keys[np.argsort(keys[:, 0])]
        return Automaton(keys[:, 0].copy(), keys[:, 1].copy(), np.array(fail), np.array(popped), np.array(rest), start, n)

    def lengths(self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word, the space before it included in its first piece."""
        order = np.argsort(starts - ends, kind="stable")
        starts, size = starts[order], (ends - starts)[order]
        node, count = np.full(len(starts), self.start), np.full(len(starts), self.start_popped)
        for step in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -step, side="left"))  # longest first: words longer than step
            byte, todo = content[starts[:live] + step].astype(np.int64), np.arange(live)
            while len(todo):
                key = node[todo] << 8 | byte[todo]
                at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                found = self.edges[at] == key
                node[todo[found]] = self.targets[at[found]]
                todo = todo[~found]
                count[todo] += self.popped[node[todo]]
                node[todo] = self.fail[node[todo]]
        out = np.empty(len(starts), dtype=np.int64)
        out[order] = count + self.rest[node]
        return out


def token_counts(docs: DataFrame, pieces: tuple[str, ...]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Words are separated by white space; each is cut greedily into the longest
    pieces, and bytes that no piece covers count one each.  Null, empty and blank
    texts have no tokens.  Repeated rows are counted each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Automaton.build(pieces))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = sent.value
        for block in text.blocks(batches, "text"):
            content, _ = text.raw(block.column("text"))
            found = text.words(block.column("text"))
            _, first, word = np.unique(text.SpanHash(content)(found.starts, found.ends), return_index=True, return_inverse=True)
            tokens = automaton.lengths(content, found.starts[first], found.ends[first])[word]
            total = np.concatenate(([0], np.cumsum(tokens)))[found.first]
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array(found.counts.astype(np.int64)), pa.array(np.diff(total).astype(np.int64))], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Words and tokens of every document, to size training runs and budgets."""
    return token_counts(read_table(spark, data_dir, "documents"), read_pieces(model_path(model)).text)
