"""Languages of documents, and their shares in documents that mix several.

Every letter is read with its two neighbours.  Counts of these trigrams over
all labelled documents give each language's likelihood of a word.
Expectation-maximisation then estimates which share of a document's words each
language wrote, and a language stays in the document's set only if it improves
the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortis.llm.shared import map_texts, runs

#: Trigrams are counted by hash; the model has so many counts for each language.
BUCKETS = 1 << 16
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point below U+30000, whether it is a letter; later ones count as none."""
    return np.array([chr(i).isalpha() for i in range(0x30000)] + [False])


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram bucket of every letter, the positions among them where words begin, and each word's text."""
    low = [t.lower() for t in texts]
    lengths = np.array([len(t) + 1 for t in low])
    codes = np.frombuffer("\n".join([*low, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[np.minimum(codes, 0x30000)]
    known = np.where(letter, codes, 0).astype(np.uint32)
    before, after = np.concatenate([[0], known[:-1]]).astype(np.uint32), np.append(known[1:], 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = (before[at] * np.uint32(0x9E3779B1)) ^ (known[at] * np.uint32(0x85EBCA77)) ^ (after[at] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    starts = np.flatnonzero(before[at] == 0)
    text_of = np.searchsorted(np.cumsum(lengths), at[starts], side="right")
    return (mixed >> np.uint32(16)).astype(np.int64), starts, text_of


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n`` over all texts of ``labelled``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in runs(batch):
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    by_lang.setdefault(lang, []).append(text or "")
                for lang, texts in by_lang.items():
                    total[lang] = total.get(lang, 0) + np.bincount(letter_grams(texts)[0], minlength=BUCKETS)
        for lang, counts in total.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts[grams])], names=["lang", "gram", "n"]
            )

    texts = labelled.where("lang is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """log10 likelihood of each trigram bucket in each language."""

    def __init__(self, counts: DataFrame):
        """``counts`` as from :func:`gram_counts`; it has at most :data:`BUCKETS` rows for each language."""
        rows = counts.toPandas()
        self.languages = sorted(rows["lang"].unique())
        table = np.zeros((len(self.languages), BUCKETS))
        table[np.searchsorted(self.languages, rows["lang"]) if len(rows) else [], rows["gram"].astype(int)] = rows["n"]
        self.log_likelihood = np.log((table + 0.1) / (table.sum(1, keepdims=True) + 0.1 * BUCKETS)).astype(np.float32)

    def mixtures(self, texts: list[str], penalty: float = 1.0, steps: int = 8) -> np.ndarray:
        """For each text the share of each language, 0 outside its chosen set; a row of zeros if it has no letter."""
        shares = np.zeros((len(texts), len(self.languages)))
        grams, starts, text_of = letter_grams(texts)
        if not len(starts) or not self.languages:
            return shares
        words = np.stack([np.add.reduceat(table[grams], starts) for table in self.log_likelihood], 1)
        present, first = np.unique(text_of, return_index=True)
        number = np.diff(np.append(first, len(text_of)))
        every = np.ones((len(present), len(self.languages)))
        order = np.argsort(-_maximise(words, first, number, every, steps)[0], axis=1, kind="stable")
        chosen = np.zeros_like(every)
        np.put_along_axis(chosen, order[:, :1], 1, 1)
        best, height = _maximise(words, first, number, chosen, 1)
        trying = np.ones(len(present), bool)
        for size in range(1, len(self.languages)):
            np.put_along_axis(chosen, order[:, size : size + 1], 1, 1)
            mine = np.repeat(trying, number)
            count = number[trying]
            at = np.concatenate([[0], np.cumsum(count)[:-1]])
            new, reached = _maximise(words[mine], at, count, chosen[trying], steps)
            better = reached > height[trying] + penalty * np.log(count + 1)
            rows = np.flatnonzero(trying)[better]
            best[rows], height[rows] = new[better], reached[better]
            trying[np.flatnonzero(trying)[~better]] = False
            if not trying.any():
                break
        shares[present] = best
        return shares


def _maximise(words: np.ndarray, first: np.ndarray, number: np.ndarray, allowed: np.ndarray, steps: int):
    """Expectation-maximisation of each text's shares of the ``allowed`` languages; also the log-likelihood reached."""
    shares = allowed / allowed.sum(1, keepdims=True)
    top = words.max(1)
    likelihood = np.maximum(np.exp(words - top[:, None]), 1e-30)
    base = np.add.reduceat(top, first, dtype=np.float64)
    for _ in range(steps):
        joint = likelihood * np.repeat(shares, number, axis=0)
        evidence = joint.sum(1)
        shares = np.add.reduceat(joint / evidence[:, None], first) / number[:, None]
    evidence = (likelihood * np.repeat(shares, number, axis=0)).sum(1)
    return shares, base + np.add.reduceat(np.log(evidence), first)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` of every row of ``docs``, from its text alone.

    ``labelled`` has ``text`` and ``lang``; rows without a language teach nothing.  ``languages`` lists the
    document's languages by share, ``lang_pred`` is the first and ``score`` its share of the words, 0 to 1.  Texts that
    are null or have no letter are ``und`` with score 0, as is everything when nothing is labelled.  Equal shares go
    by name.  Repeated rows each get a result; other columns are ignored.
    """
    model = LanguageModel(gram_counts(labelled))

    def identify(texts: list[str]) -> dict[str, list]:
        found = []
        for shares in model.mixtures(texts):
            order = np.argsort(-shares, kind="stable")
            found.append([{"lang": model.languages[i], "share": min(1.0, float(shares[i]))} for i in order if shares[i] > 0])
        return {
            "lang_pred": [f[0]["lang"] if f else UNDETERMINED for f in found],
            "score": [f[0]["share"] if f else 0.0 for f in found],
            "languages": found,
        }

    columns = "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    return map_texts(docs, ["doc_id"], identify, columns)
