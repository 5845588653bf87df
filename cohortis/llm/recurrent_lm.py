"""Log-probabilities of whole documents from a gated recurrent language model.

A word's probability is that of its class times that of the word within the
class.  The network predicts both from the words before.  The rare words of a
class count as one there, and each has a share of it by its count in all
training documents.

Frequent words, a table of fixed size, are looked up in the workers.  The
counts of the others are joined on a hash of the word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortis.llm.gated_network import GatedNetwork, Trainer, log_likelihoods
from cohortis.llm.shared import plain_words, runs, stored

#: The end of a document as a word; no other word is empty.
END = b""
#: Words counted before a task hands on its counts, and tokens that it holds at once when it trains or scores.
HELD_WORDS, HELD_TOKENS = 500_000, 8_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` over all texts of ``docs``, an end for each included."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in runs(batch):
                for text in part.column(0).to_pylist():
                    counts.update(plain_words(text or ""))
                counts[END] += part.num_rows
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, most frequent first; at most ``most`` of them.

    Words of about the same count are taken together or not at all.
    """
    level = F.round(F.log2("n") * 64).cast("int")  # below 4,096 levels for any count
    words = counts.where("length(word) > 0").withColumn("level", level)
    cut, taken = None, 0
    for r in sorted(words.groupBy("level").count().collect(), reverse=True):
        taken += r["count"]
        if taken > most:
            break
        cut = r["level"]
    if cut is None:
        return []
    found = [(bytes(r["word"]), r["n"]) for r in words.where(F.col("level") >= cut).select("word", "n").collect()]
    return sorted(found, key=lambda r: (-r[1], r[0]))


class Vocabulary:
    """Classes of all words, and places within them for the frequent ones.

    The end and the most frequent words are classes of their own.  Other words go by their last two bytes, which tell
    languages, endings and punctuation apart; rare endings share the last class.  Each class has ``slots`` places: the
    first is for all its rare words, the others for its most frequent ones.
    """

    def __init__(self, counts: DataFrame, classes: int = 64, slots: int = 32, frequent: int = 1 << 16):
        top = frequent_words(counts, frequent)
        # Two bytes have at most 65,536 values.
        ending = F.substring("word", -2, 2)
        endings = {bytes(r["e"]): [r["n"], r["v"]] for r in counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
        self.tokens, self.words = sum(n for n, _ in endings.values()), sum(v for _, v in endings.values())
        self.slots = slots
        self.own = {END: 0} | {w: i for i, (w, _) in enumerate(top[: classes * 3 // 8 - 1], 1)}
        ends = endings.pop(END, [0, 0])[0]
        # By class and place; the first place also has a share for a word never seen.
        weight = np.zeros((classes, slots))
        weight[:, 0] = 1
        counted = {END: ends} | dict(top[: len(self.own) - 1])
        for word, i in self.own.items():
            weight[i, 0] += counted[word] + (counted[word] > 0)
            if word:
                endings[word[-2:]][0] -= counted[word]
                endings[word[-2:]][1] -= 1
        ranked = sorted(endings, key=lambda e: (-endings[e][0], e))
        self.by_ending = {e: i * slots for i, e in enumerate(ranked[: classes - 1 - len(self.own)], len(self.own))}
        self.last = (classes - 1) * slots
        for e, (n, v) in endings.items():
            weight[self.by_ending.get(e, self.last) // slots, 0] += n + v
        self.place = {word: i for i, word in enumerate([END, *(w for w, _ in top)])}
        count = np.array([ends, *(n for _, n in top)], np.float64)
        self.log_count, self.known = np.log10(count + 1), count > 0
        self.code_at = np.array([self.own[w] * slots if w in self.own else self.by_ending.get(w[-2:], self.last) for w in self.place], np.uint16)
        used = np.zeros(classes, int)
        for i in range(len(self.own), len(self.place)):
            c = self.code_at[i] // slots
            if used[c] < slots - 1:
                used[c] += 1
                self.code_at[i] += used[c]
                weight[c, used[c]] = count[i] + 1
                weight[c, 0] -= count[i] + 1
        with np.errstate(divide="ignore"):
            self.log_share = np.log10(weight)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Class and place of a text's words and end as one number, the rows of its frequent words, and its other words."""
        words = [*plain_words(text), END]
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        codes = self.code_at[places]
        others = np.flatnonzero(places < 0).tolist()
        rest = [words[i] for i in others]
        codes[others] = [self.by_ending.get(w[-2:], self.last) for w in rest]
        return codes, places[places >= 0], rest

    def network(self, size: int, weights: np.ndarray | None) -> GatedNetwork:
        return GatedNetwork(self.log_share * np.log(10), size, weights)


def _trained(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray | None, size: int) -> np.ndarray | None:
    """The mean of the weights that each task reaches from ``weights`` on its own documents, by tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(vocabulary.network(size, weights))
        learned, held = 0, []

        def learn() -> None:
            held.sort(key=len, reverse=True)
            groups = range(0, len(held), 256)
            for i in np.random.default_rng(learned).permutation(groups):
                trainer.learn(held[i : i + 256], 0)
            held.clear()

        waiting = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(vocabulary.read(text or "")[0])
                waiting += len(held[-1])
                if waiting > HELD_TOKENS:
                    learn()
                    learned, waiting = learned + waiting, 0
        learn()
        learned += waiting
        if learned:
            total = (trainer.network.weights.astype(np.float64) * learned).tobytes()
            yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId() % 256, "tokens": learned, "total": total}], schema)

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(t) for t in frame["total"])
        return pd.DataFrame({"task": frame["task"][:1], "tokens": [frame["tokens"].sum()], "total": [total.tobytes()]})

    schema = pa.schema([("task", pa.int32()), ("tokens", pa.int64()), ("total", pa.binary())])
    columns = "task int, tokens long, total binary"
    reached = docs.select(F.col("text").cast("string")).mapInArrow(train, columns).groupBy("task").applyInPandas(add, columns).collect()
    if not reached:
        return weights
    return sum(np.frombuffer(r["total"]) for r in sorted(reached)) / sum(r["tokens"] for r in reached)


def score_documents(docs: DataFrame, training: DataFrame, size: int = 16) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row of ``docs``.

    Tokens are the words between ASCII white space, with A-Z in lower case, and one end.  ``score`` is the model's log10
    probability of the whole text and ``base_score`` that of smoothed word counts alone; ``n_known`` counts tokens that
    occur in ``training``, and ``train_tokens`` all tokens there.  The network learns from every training document once:
    an eighth of them makes a first mean of all tasks' weights, from which the others go on.  Null and empty texts are
    an end alone.  Repeated rows each get a score; other columns are ignored.  Without training documents the scores
    are those of untrained weights.
    """
    counts = stored(word_counts(training), "word-counts")
    vocabulary = Vocabulary(counts)
    first = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    weights = _trained(training.where(first), vocabulary, None, size)
    weights = _trained(training.where(~first | F.col("text").isNull()), vocabulary, weights, size)
    network, log_share = vocabulary.network(size, weights), vocabulary.log_share.ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, number = [], 0, TaskContext.get().partitionId() << 40

        def scored() -> pa.RecordBatch:
            held.sort(key=lambda row: len(row[-1]), reverse=True)
            logs = [log_likelihoods(network, [r[-1] for r in held[i : i + 1024]], 0) for i in range(0, len(held), 1024)]
            columns = [*zip(*(r[:-1] for r in held))] + [np.concatenate(logs) / np.log(10)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            for part in runs(batch):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    codes, places, rest = vocabulary.read(text or "")
                    keys = [xxhash.xxh64_intdigest(w, 42) - (1 << 63) for w in rest]
                    held.append(
                        (number, doc_id, len(codes), int(vocabulary.known[places].sum()), vocabulary.log_count[places].sum(),
                         log_share[codes].sum(), keys, codes)
                    )
                    number, waiting = number + 1, waiting + len(codes)
                if waiting > HELD_TOKENS // 4:
                    yield scored()
                    held, waiting = [], 0
        if held:
            yield scored()

    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("log_count", pa.float64()),
         ("log_share", pa.float64()), ("others", pa.list_(pa.int64())), ("log_words", pa.float64())]
    )
    columns = "row long, doc_id long, n_tokens long, known long, log_count double, log_share double, others array<long>, log_words double"
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, columns), "scored-texts")
    # The hash of the workers, with its sign bit turned so that it fits a signed number.
    keyed = counts.select(F.xxhash64("word").bitwiseXOR(F.lit(-(1 << 63))).alias("key"), "n")
    others = (
        rows.select("row", F.explode("others").alias("key"))
        .join(keyed, "key")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("more_known"))
    )
    log_count = F.col("log_count") + F.coalesce("more", F.lit(0.0))
    return rows.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_count - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.words + 1)))).alias("base_score"),
        (log_count - F.col("log_share") + F.col("log_words")).alias("score"),
    )
