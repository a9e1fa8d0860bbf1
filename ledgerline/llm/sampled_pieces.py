"""Several distinct SentencePiece segmentations of each text, sampled without replacement.

A text's segmentations form a lattice, in which a piece has a weight by its rank in the
vocabulary. Gumbel noise added to the log-probability of every segmentation would make the k
largest a sample without replacement. The search gets the same sample without listing them:
it keeps sets of segmentations with the largest noisy value that each holds, takes the best
set, draws its best member, and splits the rest by where they leave that member. Each sample
comes with the probability of its inclusion, for unbiased weighting.
"""

from __future__ import annotations

import os
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate
from math import exp, log
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ledgerline.sources.storage import read_table

SAMPLES = 3
# Exponent of the pieces' probabilities: higher keeps closer to the likeliest segmentation.
SHARPNESS = 1.0
SPACE = "▁"
# Words whose lattices a process remembers.
REMEMBERED_WORDS = 50_000


class PieceLattice:
    """Segmentations of words into the pieces of a SentencePiece model.

    The n-th piece weighs 1 / (n + 10), as words in natural text do by rank. A character without
    a piece is written as its UTF-8 bytes. Pieces never reach over the start of a word."""

    def __init__(self, path: str, sharpness: float = SHARPNESS):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.decode = model.decode
        self._bytes, self._pieces = {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self._pieces[piece] = ((i,), -sharpness * log(i + 10))
        self._longest = max(map(len, self._pieces))
        self._rare = -sharpness * log(model.get_piece_size() + 10)
        self.word = lru_cache(maxsize=REMEMBERED_WORDS)(self._word)

    def _word(self, word: str) -> list[tuple[list[float], list[tuple]]]:
        """For each character: cumulative chances of the pieces that start there, and for each
        piece its ids, where it ends, and its chance."""
        ahead, nodes = [0.0] * (len(word) + 1), [None] * len(word)
        for start in range(len(word) - 1, -1, -1):
            edges = []
            for end in range(start + 1, min(len(word), start + self._longest) + 1):
                if found := self._pieces.get(word[start:end]):
                    edges.append((found[0], end, found[1] + ahead[end]))
                elif end == start + 1:
                    ids = tuple(self._bytes[b] for b in word[start].encode("utf-8", "replace"))
                    edges.append((ids, end, self._rare * len(ids) + ahead[end]))
            top = max([e[2] for e in edges])
            chances = [exp(e[2] - top) for e in edges]
            total = sum(chances)
            ahead[start] = top + log(total)
            edges = [(ids, end, c / total) for (ids, end, _), c in zip(edges, chances)]
            nodes[start] = ([c / total for c in accumulate(chances)], edges)
        return nodes


def _words(text: str) -> list[str]:
    """The text as SentencePiece sees it, cut before each word's space mark."""
    parts = (" " + text).replace(" ", SPACE).split(SPACE)[1:]
    words, marks = [], ""
    for part in parts:
        marks += SPACE
        if part:
            words.append(marks + part)
            marks = ""
    return words + [marks] * bool(marks)


def segmentations(text: str, key: str, lattice: PieceLattice,
                  k: int = SAMPLES) -> list[tuple[list[int], float, float]]:
    """Up to `k` distinct segmentations: piece ids, log-probability and chance of inclusion. The
    same text and key always give the same ones. An empty text has one, without pieces."""
    if not text:
        return [([], 0.0, 1.0)]
    random = Random(f"{key}\0{len(text)}")
    nodes = [lattice.word(w) for w in _words(text)]

    def gumbel(log_chance: np.ndarray, limit: float) -> np.ndarray:
        """Largest noisy values of sets with these chances, given that none exceeds `limit`."""
        drawn = np.frombuffer(random.randbytes(8 * len(log_chance)), np.uint64)
        noise = log_chance - np.log(-np.log((drawn // 2048 + 0.5) / 2.0**53))
        return -np.logaddexp(-limit, -noise)

    # A set: noisy value, tie-breaker, the steps it shares, and the pieces it must not take next.
    heap = [(-float(gumbel(np.zeros(1), np.inf)[0]), 0, [], frozenset())]
    found, count = [], 1
    while heap and len(found) <= k:
        value, _, steps, barred = heappop(heap)
        fixed = len(steps)
        steps = list(steps)
        word, at = (steps[-1][1], steps[-1][2]) if steps else (0, 0)
        if steps and at == len(nodes[word]):
            word, at = word + 1, 0
        while word < len(nodes):
            cumulative, edges = nodes[word][at]
            if barred and len(steps) == fixed:
                left = [0.0 if i in barred else e[2] for i, e in enumerate(edges)]
                pick = random.choices(range(len(edges)), left)[0]
            else:
                pick = min(bisect(cumulative, random.random() * cumulative[-1]), len(edges) - 1)
            end = edges[pick][1]
            steps.append((pick, word, end, at))
            word, at = (word + 1, 0) if end == len(nodes[word]) else (word, end)
        taken = [nodes[w][start][1][pick] for pick, w, _, start in steps]
        chances = np.array([t[2] for t in taken])
        logs = np.concatenate([[0.0], np.cumsum(np.log(chances))])
        found.append((-value, [i for t in taken for i in t[0]], float(logs[-1])))
        # The rest of the set: leaves this member at one of the steps that were free.
        rest = 1 - chances[fixed:]
        if barred and len(rest):
            rest[0] -= sum(nodes[steps[fixed][1]][steps[fixed][3]][1][i][2] for i in barred)
        open_ = [fixed + int(i) for i in np.flatnonzero(rest > 1e-12)]
        values = gumbel(logs[open_] + np.log(rest[[i - fixed for i in open_]]), -value)
        for i in np.argsort(-values)[:k + 1 - len(found)]:
            step = open_[i]
            bars = frozenset([steps[step][0]]) | (barred if step == fixed else frozenset())
            heappush(heap, (-float(values[i]), count, steps[:step], bars))
            count += 1
    limit = found[k][0] if len(found) > k else -np.inf
    return [(ids, p, float(-np.expm1(-np.exp(min(p - limit, 700.0))))) for _, ids, p in found[:k]]


def sampled(rows: DataFrame, keys: list[str], model_path: str, k: int = SAMPLES,
            text_col: str = "text") -> DataFrame:
    """Returns for each row of `rows` up to `k` distinct segmentations of its whole text: `keys`,
    sample (from 1, by falling noisy value), piece_ids, log_probability and inclusion.

    The values of `keys` seed a row's samples, so a second run or a repeated row gives the same.
    A null text counts as empty and has one segmentation without pieces. Decoding any of them
    gives the text. An empty table gives no rows."""
    own = rows.select(*keys, F.coalesce(text_col, F.lit("")).alias("text to segment"))
    schema = StructType([*own.schema.fields[:-1], StructField("sample", IntegerType()),
                         StructField("piece_ids", ArrayType(IntegerType())),
                         StructField("log_probability", DoubleType()), StructField("inclusion", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model_path)
        for batch in batches:
            seeds = zip(*(c.to_pylist() for c in batch.columns[:-1]))
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [(i, n + 1, *s) for i, text in enumerate(part.columns[-1].to_pylist())
                         for n, s in enumerate(segmentations(text, repr(next(seeds)), lattice, k))]
                at, *columns = zip(*found)
                kinds = [pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(at)) for c in part.columns[:-1]),
                     *(pa.array(c, t) for c, t in zip(columns, kinds))], names=schema.names)

    return own.mapInArrow(run, schema)


@lru_cache(maxsize=2)
def _lattice(path: str) -> PieceLattice:
    return PieceLattice(path)


def conversation_samples(spark: SparkSession, base: str) -> DataFrame:
    """Sampled segmentations of every turn of `conversations`, to vary its tokens between epochs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled(read_table(spark, base, "conversations"), ["conv_id", "turn"], path)
