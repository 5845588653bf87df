"""Benchmark passages in training documents, verbatim or paraphrased.

Passages span a latent semantic space: the singular vectors of their TF-IDF
matrix, found by a randomised decomposition in the executors, with word weights
from the whole corpus.  Windows of the documents are projected into it, and
those near a passage by cosine are candidates.  A space has as many directions
as passages, so none is lost, and larger benchmarks have several spaces.

Candidates are verified by longest common subsequences: within each clause of
the passage, most of the weight must follow in the document in the same order,
or somewhat less along with the passage's answer, its last words.  The order of
the clauses is free.

Blocks of the benchmark, with their spaces, go to every worker; the documents
are read twice for each and never shuffled.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortis.llm.shared import runs

#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD, _SPLIT_WORD = re.compile(r"[^\W_]+"), re.compile(rf"[^\W_{_UNSPACED}]+|(?!_)\w")
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_CLAUSE_END = re.compile("[.,;:!?\\n\u3002\uff0c\u3001\uff1b\uff1a\uff01\uff1f]+")
#: Directions of a latent space, and passages in it; words in a cell, where windows begin; least part of a passage in one.
RANK, CELL, LEAST_HELD = 64, 8, 0.3
#: Parts of shorter passages cannot be told from chance; only their whole word sequence counts.
LEAST_WORDS = 8
#: Words at a passage's end that count as its answer.
ANSWER_WORDS = 5
#: Words of text looked up at once; bounds a worker's memory where many passages share their words.
PIECE_WORDS = 1 << 15


def words(text: str) -> list[str]:
    """Letters and digits in lower case, cut at all else; each letter of a script without spaces is a word."""
    split = not text.isascii() and _HAS_UNSPACED.search(text)
    return (_SPLIT_WORD if split else _WORD).findall(text.lower())


def clauses(text: str) -> list[list[str]]:
    """The words of a text, cut at punctuation; clauses of under five words join the one before, long ones are halved."""
    joined: list[list[str]] = []
    for part in filter(None, map(words, _CLAUSE_END.split(text))):
        if joined and min(len(part), len(joined[-1])) < 5:
            joined[-1] += part
        else:
            joined.append(part)
    cut = []
    for clause in joined:
        parts = -(-len(clause) // 12)
        cut += [clause[len(clause) * i // parts : len(clause) * (i + 1) // parts] for i in range(parts)]
    return cut


def word_numbers(texts: list[str], number: dict[str, int], gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words, 0 if not in ``number``, and where each text begins; ``gap`` times -1 follows each text."""
    parts, starts, at = [], [], 0
    space = np.full(gap, -1)
    for text in texts:
        found = words(text)
        parts += [np.fromiter(map(number.get, found, repeat(0)), np.int64, len(found)), space]
        starts.append(at)
        at += len(found) + gap
    return np.concatenate(parts or [space]), np.array(starts, np.int64)


def document_frequencies(docs: DataFrame, number: dict[str, int]) -> np.ndarray:
    """In how many documents each numbered word occurs; at 0, the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number) + 1, np.int64)
        for batch in batches:
            for part in runs(batch):
                texts = [t or "" for t in part.column(0).to_pylist()]
                ids, starts = word_numbers(texts, number)
                n_texts = total[0] + len(texts)
                for own in np.split(ids, starts[1:]):
                    total[own] += 1  # once, however often the text repeats the word
                total[0] = n_texts
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(number) + 1)
    for row in counted.collect():  # at most one row per word of the benchmark
        frequency[row["word"]] = row["n"]
    return frequency


def singular_directions(matrix: np.ndarray, rank: int, seed: int = 1) -> np.ndarray:
    """The strongest right singular directions of ``matrix``, up to ``rank``, a column each, by random projection."""
    width = min(rank, *matrix.shape)
    sample = matrix @ np.random.default_rng(seed).normal(size=(matrix.shape[1], width))
    for _ in range(2):
        sample = matrix @ (matrix.T @ np.linalg.qr(sample)[0])
    basis = np.linalg.qr(sample)[0]
    _, sizes, directions = np.linalg.svd(basis.T @ matrix, full_matrices=False)
    return directions[sizes > 1e-9 * max(sizes.max(initial=0), 1e-300)].T


class LatentSpace:
    """Passages and words as vectors of one latent space.

    A passage's vector has the rarer half of its own words, so even one copied into most documents has some.
    """

    def __init__(self, items: list[int], passages: list[np.ndarray], weight: np.ndarray, rank: int):
        told = []
        for words_ in passages:
            own, times = np.unique(words_, return_counts=True)
            rare = np.argsort(-weight[own], kind="stable")[: -(-len(own) // 2)]
            told.append((own[rare], times[rare] * weight[own[rare]]))
        self.words = np.unique(np.concatenate([own for own, _ in told]))
        matrix = np.zeros((len(items), len(self.words)))
        for i, (own, parts) in enumerate(told):
            matrix[i, np.searchsorted(self.words, own)] = parts / np.linalg.norm(parts)
        directions = singular_directions(matrix, rank)
        # A word's vector has its weight; that of a passage is as long as what the space holds of it.
        self.vectors = np.vstack([np.zeros(directions.shape[1]), directions * weight[self.words, None]]).astype(np.float32)
        self.passages = (matrix @ directions).astype(np.float32)
        self.lengths = np.array([np.linalg.norm(parts) for _, parts in told], np.float32)
        self.items = np.array(items)
        widths = np.array([CELL << max(1, -(-(len(p) + CELL - 1) // CELL) - 1).bit_length() for p in passages])
        self.by_width = [(int(w), np.flatnonzero(widths == w)) for w in np.unique(widths)]

    def near(self, ids: np.ndarray, least_cosine: float) -> Iterator[tuple[int, int, int, float]]:
        """Stretches of ``ids`` that may hold a passage: its number, where it begins and ends, and the cosine.

        Windows begin at every cell and are wide enough for one of them to hold the whole passage.
        """
        row = np.searchsorted(self.words, ids)
        row[row == len(self.words)] = 0
        at = np.flatnonzero(self.words[row] == ids)
        if not len(at):
            return
        cell, first = np.unique(at // CELL, return_index=True)
        sums = np.zeros((-(-len(ids) // CELL), self.vectors.shape[1]), np.float32)
        sums[cell] = np.add.reduceat(self.vectors[row[at] + 1], first, axis=0)
        cells = 1
        for width, members in self.by_width:
            while cells * CELL < width:
                sums[:-cells] += sums[cells:]
                cells *= 2
            size = np.linalg.norm(sums, axis=1)
            some = np.flatnonzero(size)
            dot = sums[some] @ self.passages[members].T
            held = dot / self.lengths[members]
            cosine = dot / size[some, None]
            # A window that holds nearly all of a passage counts whatever else is in it.
            start, member = np.nonzero((held >= LEAST_HELD) & (cosine >= least_cosine) | (held >= 0.9))
            best: dict[tuple[int, int], tuple[int, int, float]] = {}
            for i, m, value in zip(some[start].tolist(), member.tolist(), cosine[start, member].tolist()):
                key = (m, i * CELL // (width // 2))  # near starts are one stretch
                low, high, most = best.get(key, (i, i, 0.0))
                best[key] = (min(low, i), max(high, i), max(most, value))
            for (m, _), (low, high, most) in best.items():
                yield int(self.items[members[m]]), low * CELL, high * CELL + width, min(1.0, most)


class Passages:
    """The benchmark's passages with what is needed to find them in texts."""

    def __init__(self, items: list[tuple[int, str]], number: dict[str, int], weight: np.ndarray, spaces: list[LatentSpace]):
        self.number, self.spaces = number, spaces
        self.ids = [i for i, _ in items]
        self.words = [word_numbers([text], number)[0] for _, text in items]
        self.gap = max((width for space in spaces for width, _ in space.by_width), default=0)
        self.places: list[dict[int, int]] = []
        self.open_bits: list[int] = []
        self.weights: list[np.ndarray] = []
        for _, text in items:
            masks, weights, bits, at = defaultdict(int), [], 0, 0
            for clause in clauses(text):
                for word in clause:
                    masks[number[word]] |= 1 << at
                    weights.append(weight[number[word]])
                    bits |= 1 << at
                    at += 1
                weights.append(0.0)  # a bit between clauses, where carries end
                at += 1
            self.places.append(dict(masks))
            self.open_bits.append(bits)
            self.weights.append(np.array(weights))

    def missing(self, item: int, text: list[int]) -> np.ndarray:
        """True for each bit whose word is not in its clause's longest common subsequence with ``text``."""
        places = self.places[item]
        state = words_ = self.open_bits[item]
        for word in text:
            if met := state & places.get(word, 0):
                state = ((state + met) | (state - met)) & words_
        size = len(self.weights[item])
        return np.unpackbits(np.frombuffer(state.to_bytes(-(-size // 8), "little"), np.uint8), count=size, bitorder="little").astype(bool)

    def find(self, texts: list[str], least_cosine: float, least_share: float, least_with_answer: float) -> list[list[dict]]:
        """For each text the passages it holds."""
        found: list[dict[int, dict]] = [{} for _ in texts]
        ids, starts = word_numbers(texts, self.number, self.gap)
        ends = np.append(starts[1:], len(ids)) - self.gap
        for piece in range(0, len(ids), PIECE_WORDS):
            part = ids[piece : piece + PIECE_WORDS + self.gap]
            for space in self.spaces:
                for item, begin, end, cosine in space.near(part, least_cosine):
                    # A window may begin in the gap before its text or end in the next gap.
                    text = int(np.searchsorted(starts, piece + end - 1, side="right")) - 1
                    if starts[text] >= piece + end or text and ends[text - 1] > piece + begin:
                        text -= 1
                    around = ids[max(int(starts[text]), piece + begin) : min(int(ends[text]), piece + end)]
                    self._verify(found[text], item, around, cosine, least_share, least_with_answer)
        return [list(of_text.values()) for of_text in found]

    def _verify(self, found, item, around, cosine, least_share, least_with_answer) -> None:
        number, size = self.ids[item], len(self.words[item])
        if size < LEAST_WORDS:
            if len(around) >= size and (np.lib.stride_tricks.sliding_window_view(around, size) == self.words[item]).all(1).any():
                found[number] = {"item_id": number, "cosine": cosine, "share": 1.0, "answer": True}
            return
        missing, weights = self.missing(item, around.tolist()), self.weights[item]
        share = 1 - float(weights[missing].sum() / weights.sum())
        answered = int(missing[weights > 0][-ANSWER_WORDS:].sum()) <= 1
        if share >= least_share or share >= least_with_answer and answered:
            if share > found.get(number, {}).get("share", 0):
                found[number] = {"item_id": number, "cosine": cosine, "share": share, "answer": answered}


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    least_cosine: float = 0.35,
    least_share: float = 0.55,
    least_with_answer: float = 0.45,
    block_passages: int = 4096,
    least_words: int = 1,
) -> DataFrame:
    """A row for each document and benchmark passage it holds: ``doc_id``, ``item_id``, ``cosine``, ``share``, ``answer``.

    ``benchmark`` has ``item_id`` and ``text``; passages without words, null ones included, are ignored, and those
    of fewer than eight words match only where all of them follow one another.
    Workers hold about ``block_passages`` of them at a time: a larger benchmark is searched for in blocks, each of which
    reads the documents anew.  ``share`` is the part of the passage that follows in the document in the order of each
    clause, by the weight of its words: ``least_share`` makes a match, or ``least_with_answer`` together with the
    passage's last words (``answer``).  Passages of fewer than ``least_words`` words are left out.
    Null and empty documents match nothing; texts of any length are searched whole; repeated rows match alike; other
    columns are ignored.  Without documents or passages the result is empty.
    """
    kept = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
    blocks = max(1, -(-kept.count() // block_passages))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_block_overlaps(docs, kept.where(block == i), least_cosine, least_share, least_with_answer, least_words) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _latent_spaces(spark: SparkSession, items: list[tuple[int, str]], number: dict[str, int], weight: np.ndarray) -> list[LatentSpace]:
    """A latent space for every :data:`RANK` passages, each made by a task."""
    if not items:
        return []

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        space = LatentSpace(rows["item"].tolist(), [np.array(w) for w in rows["words"]], weight, RANK)
        return pd.DataFrame({"space": [key[0]], "data": [pickle.dumps(space)]})

    rows = [(i // RANK, i, word_numbers([text], number)[0].tolist()) for i, (_, text) in enumerate(items)]
    fitted = spark.createDataFrame(rows, "space int, item int, words array<long>").groupBy("space").applyInPandas(fit, "space int, data binary")
    return [pickle.loads(r["data"]) for r in sorted(fitted.collect())]


def _block_overlaps(docs: DataFrame, kept: DataFrame, least_cosine: float, least_share: float, least_with_answer: float, least_words: int) -> DataFrame:
    """:func:`benchmark_overlaps` for passages that fit a worker's memory."""
    items = sorted((r["item_id"], r["text"]) for r in kept.collect() if len(words(r["text"])) >= max(1, least_words))
    number = {w: i for i, w in enumerate(sorted({w for _, text in items for w in words(text)}), 1)}
    frequency = document_frequencies(docs, number)
    weight = np.maximum(np.log((frequency[0] + 1) / (frequency + 0.5)), 0.01)
    passages = Passages(items, number, weight, _latent_spaces(docs.sparkSession, items, number, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = passages.find(texts, least_cosine, least_share, least_with_answer)
                rows = [{"doc_id": d, **f} for d, of_text in zip(part.column(0).to_pylist(), found) for f in of_text]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("share", pa.float64()), ("answer", pa.bool_())])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, item_id long, cosine double, share double, answer boolean"
    )
