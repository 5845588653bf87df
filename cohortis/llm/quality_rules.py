"""Text quality from a sparse ensemble of rules.

Documents are described by statistics of their words and lines.  Shallow trees
are grown on labelled documents, and every path from a root becomes a rule, a
conjunction of thresholds.  A logistic regression with an L1 penalty gives
most rules no weight.  The rest are compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortis.llm.shared import map_texts, stored

STATISTICS = (
    "words", "word_length", "distinct_words", "top_word", "echoed_words", "distinct_lines", "top_line", "line_words",
    "letters", "capitals", "digits", "marks", "marked_words", "short_words", "ended_lines",
)

_LOWER, _UPPER, _DIGITS = bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789"
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-")


def text_statistics(text: str) -> list[float]:
    """The :data:`STATISTICS` of one text, most of them shares from 0 to 1; all 0 for a text without words."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda some: len(raw) - len(raw.translate(None, some))
    counts, line_counts = Counter(words), Counter(lines)
    upper, digits, marks = without(_UPPER), without(_DIGITS), without(_MARKS)
    high = len(raw) - len(raw.translate(None, bytes(range(128, 256))))
    return [
        float(n),
        size / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(line_counts) / len(lines),
        max(line_counts.values()) / len(lines),
        n / len(lines),
        (without(_LOWER) + upper + high) / size,
        upper / size,
        digits / size,
        marks / size,
        sum(w[-1] in _MARKS for w in words) / n,
        sum(len(w) < 4 for w in words) / n,
        sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the :data:`STATISTICS` of every row of ``docs``."""
    compute = lambda texts: dict(zip(STATISTICS, map(list, zip(*map(text_statistics, texts)))))
    return map_texts(docs, ["doc_id"], compute, ", ".join(f"{s} double" for s in STATISTICS))


Rule = tuple[tuple[str, bool, float], ...]


def tree_rules(description: str) -> list[Rule]:
    """The distinct root-to-node paths in a forest's printed form; conditions are (statistic, above, threshold)."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []  # with the indent of each condition
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent = len(found[1])
            condition = STATISTICS[int(found[2])], found[3] == ">", float(found[4])
            path = [(i, c) for i, c in path if i < indent] + [(indent, condition)]
            rules[tuple(sorted({c for _, c in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions hold, else 0.0."""
    return reduce(and_, [F.col(s) > t if above else F.col(s) <= t for s, above, t in rule]).cast("double")


def fit_quality(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> Column:
    """The probability of ``label`` 1 as a column over the :data:`STATISTICS`, learned from ``rows``.

    Rows of one label alone, or none, give their share of ones, or 0.5.
    """
    held = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(held) < 2:
        return F.lit(float(max(held, default=0.5)))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(
        featuresCol="statistics", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7
    ).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(held.get(1, 0) / sum(held.values()))
    marked = rows.select("label", F.array(*map(rule_column, rules)).alias("rules"))
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        marked.select("label", array_to_vector("rules").alias("rules"))
    )
    weighted = [rule_column(r) * float(w) for r, w in zip(rules, lasso.coefficients) if w]
    return 1 / (1 + F.exp(-sum(weighted, F.lit(float(lasso.intercept)))))


def score_quality(docs: DataFrame, labelled: DataFrame, max_labelled: int = 50_000, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row of ``docs``, from its text alone.

    ``labelled`` has ``doc_id``, unique there, and ``quality`` 0 or 1; it labels documents of ``docs``.  If it has more
    than ``max_labelled`` rows, an even sample of about so many is learned from.  ``score`` is the probability of
    quality 1, and ``predicted`` is 1 from ``threshold`` on.  Null, empty and blank texts have statistics of 0 and are
    scored by them; repeated rows each get a score; other columns are ignored.
    """
    statistics = stored(document_statistics(docs), "text-statistics")
    labels = labelled.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    score = fit_quality(stored(statistics.join(labels, "doc_id"), "labelled-statistics"))
    return statistics.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
