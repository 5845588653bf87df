"""Secrets in texts: keys of known shape, and values in credential contexts that are hard to guess.

Known shapes are assignments to credential names, cloud access keys and long
hexadecimal runs.  Other values that a text presents as a password or key are
judged by guess cost: the cheapest way to cut the value into words, dates,
repeats, keyboard walks and brute-force characters, as an attacker would try
them.  Cheap values, such as ``password123``, are not secrets.

Words cost by their rank in the documents themselves, credential values left
out.  The counts of all words stay in a table; only those of words that occur
in credential values are joined to the documents they occur in.  The driver
gets the distribution of the counts and how often letters follow each other,
tables of fixed size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import inf, log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortis.llm.shared import map_texts, runs, spread_join, stored

KINDS = ("assign", "access", "hex", "guess")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_CONTEXT_NAMES = (*_NAMES, "pwd", "passphrase", "credential")
#: A credential name, a short link such as ``is``, ``:`` or ``=>``, and the value up to white space or a quote.
_CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|credentials?)["']?\s{0,3}(?:[:=]>?|\bis\b|\bwas\b)\s{0,3}["'`]?([^\s"'`]+)""",
    re.IGNORECASE | re.ASCII,
)

#: Words that attackers try first, most common first.
COMMON_WORDS = (
    "password pass word admin login welcome letmein user root test guest master hello secret love dragon monkey "
    "football baseball princess sunshine shadow superman batman summer winter spring autumn flower computer internet "
    "server access system default changeme temp qwerty abc iloveyou starwars freedom whatever trustno money happy "
    "family house home work office company service account mail email phone mobile black white green blue red orange"
).split()

_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
#: Words as people write them, and what one costs where no counts are at hand: as much as a large dictionary takes.
_LETTERS, _DICTIONARY_COST = re.compile(r"[^\W\d_][a-zß-ÿ]{2,}"), 5.0
#: log10 of the guesses for one character: digits, marks that join words, a lower-case letter at most, and all else.
_DIGIT, _JOINT, _LETTER, _OTHER = 1.0, 0.5, 1.3, 1.5
_JOINTS = frozenset("-_./:,")
_REPEAT, _WALK, _YEAR, _DAY, _CAPITAL = 2.5, 3.0, 2.0, 4.5, 0.5
#: No word, date or common password is longer.
_LONGEST_PART = 48
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEYS = {(a, b) for row in _KEY_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}
_DATE = re.compile(
    r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
    r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
)
_PLAIN = str.maketrans("@4310$5!7", "aaeiossit")


#: Scheme and host of an address, which are public; one with a password in it is none of these.
_PUBLIC_ADDRESS = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^/?#@]*(?![^/?#]*@)")


def guess_cost(value: str, words: Mapping[str, float] | None = None, letters: Mapping[str, float] | None = None, enough: float = inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes; 0 for an empty value.

    ``words`` has the costs of words in lower case; without it, every run of letters passes for a dictionary word.
    ``letters`` has the costs of a letter after another one, in pairs.  From ``enough`` on, costs are not told apart.
    """
    low, size = value.lower(), len(value)
    plain = low.translate(_PLAIN)
    best = [0.0] + [inf] * size
    walk = repeat = 0  # starts of the keyboard walk and of the repeat that go on at i
    before_walk = before_repeat = inf  # the least cost of what precedes such a part of three characters or more
    for i, char in enumerate(value):
        if i and low[i] != low[i - 1]:
            repeat, before_repeat = i, inf
        if i and (low[i - 1], low[i]) not in _NEXT_KEYS:
            walk, before_walk = i, inf
        if char.isdigit():
            cost = _DIGIT
        elif "a" <= char <= "z":
            cost = min(_LETTER, letters.get(value[i - 1 : i + 1], _LETTER)) if letters and i else _LETTER
        else:
            cost = _JOINT if char in _JOINTS else _OTHER
        end = min(best[i + 1], best[i] + cost)
        if i - repeat >= 2:
            before_repeat = min(before_repeat, best[i - 2])
            end = min(end, before_repeat + _REPEAT)
        if i - walk >= 2:
            before_walk = min(before_walk, best[i - 2])
            end = min(end, before_walk + _WALK)
        best[i + 1] = end
        for stop in range(i + 3, min(size, i + _LONGEST_WORD) + 1):
            rank = _RANK.get(low[i:stop]) or 2 * _RANK.get(plain[i:stop], 0)
            if rank:
                capital = 0.0 if value[i:stop] == low[i:stop] else _CAPITAL
                best[stop] = min(best[stop], best[i] + log10(rank) + 0.5 + capital)
        if (not i or not value[i - 1].isalpha() or char.isupper()) and (run := _LETTERS.match(value, i)):
            known = _DICTIONARY_COST if words is None else words.get(run[0].lower(), inf)
            if words is None or run.end() - i <= _LONGEST_PART:
                best[run.end()] = min(best[run.end()], best[i] + known)
        if char.isdigit() and (date := _DATE.match(value, i)):
            best[date.end()] = min(best[date.end()], best[i] + (_YEAR if date.end() - i == 4 else _DAY))
        # What follows cannot make up for it once every part that may still be open began at a high cost.
        if i % 64 == 63 and words is not None and min(before_walk, before_repeat, *best[i - _LONGEST_PART : i + 2]) >= enough:
            return enough
    return best[size]


def word_costs(docs: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """``word`` and ``cost`` of all words that two documents or more use, and the costs of letters after each other.

    A word costs the log10 of its rank among all by the number of documents.  Values in credential contexts do not
    count, or a password in many copies of a text would pass for a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                n: Counter[str] = Counter()
                for text in part.column(0).to_pylist():
                    low = (text or "").lower()
                    if any(name in low for name in _CONTEXT_NAMES):
                        low = _CONTEXT.sub(" ", low)
                    n.update(set(_LETTERS.findall(low)))
                yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    frequent = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").withColumn("level", F.floor(8 * F.log2("n"))), "frequent-words")
    # Counts are told apart in steps of a twelfth: at most 512 levels.
    levels = sorted(((r["level"], r["count"]) for r in frequent.groupBy("level").count().collect()), reverse=True)
    costs, rank = [], 0
    for level, held in levels:
        rank += held
        costs += [F.lit(level), F.lit(log10(rank + 1))]
    cost = F.element_at(F.create_map(*costs), F.col("level")) if costs else F.lit(0.0)
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    following = frequent.select(F.explode(pairs).alias("pair")).where("pair rlike '^[a-z]{2}$'").groupBy("pair").count().collect()  # at most 676
    after: Counter[str] = Counter()
    for r in following:
        after[r["pair"][0]] += r["count"]
    return frequent.select("word", cost.alias("cost")), {r["pair"]: -log10((r["count"] + 1) / (after[r["pair"][0]] + 26)) for r in following}


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Secrets of known shape, as (start, end, kind's index in :data:`KINDS`), and places of other values to be judged."""
    found = [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)] + [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    values = []
    low = text.lower()
    if any(name in low for name in _CONTEXT_NAMES):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        # The furthest end among the secrets that begin before a place tells whether one reaches beyond it.
        begins, furthest = [a for a, _, _ in sorted(found)], [0, *accumulate((b for _, b, _ in sorted(found)), max)]
        for m in _CONTEXT.finditer(text):
            start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)]}"))
            if address := _PUBLIC_ADDRESS.match(text, start, end):
                start = address.end()
            if start < end and furthest[bisect_left(begins, end)] <= start:
                values.append((start, end))
    return sorted(found, key=lambda span: (span[0], span[2])), values


_FOUND = "shaped array<struct<start:int,end:int,kind:int>>, `values` array<struct<start:int,end:int,value:string>>, words array<string>"


def _scanned(docs: DataFrame, keep: list[Column | str]) -> DataFrame:
    """``row`` (unique), ``kept``, what :func:`scan` finds, the words in values, and ``costs`` of those that are known."""

    def find(texts: list[str]) -> dict[str, list]:
        shaped, values, words = [], [], []
        for text in texts:
            found, places = scan(text)
            shaped.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
            values.append([{"start": a, "end": b, "value": text[a:b]} for a, b in places])
            words.append(sorted({w.lower() for a, b in places for w in _LETTERS.findall(text[a:b])}))
        return {"shaped": shaped, "values": values, "words": words}

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), F.col("text").cast("string").alias("text"))
    return stored(map_texts(rows, ["row", "kept"], find, _FOUND), "scanned-texts")


def _judged(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """``rows`` from :func:`_scanned` with the costs of the words in their values; most have none and stay where they are."""
    used = rows.where(F.size("words") > 0).select("row", F.explode("words").alias("word"))
    known = spread_join(used, costs, "word", "row").where("cost is not null")
    of_row = known.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("costs"))
    none = F.lit(None).cast("map<string,double>").alias("costs")
    return rows.where(F.size("words") > 0).join(of_row, "row", "left").unionByName(rows.where(F.size("words") == 0).select("*", none))


def _spans(shaped: list[dict], values: list[dict], costs: list[tuple[str, float]] | None, letters: Mapping[str, float], least_cost: float) -> list[tuple[int, int, int]]:
    words = dict(costs or ())
    found = [(s["start"], s["end"], s["kind"]) for s in shaped]
    found += [(v["start"], v["end"], 3) for v in values if guess_cost(v["value"], words, letters, least_cost) >= least_cost]
    return sorted(found, key=lambda span: (span[0], span[2]))


def find_secrets(docs: DataFrame, least_cost: float = 8.0) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: kind, start and end (code points, end exclusive) of each secret.

    A value in a credential context counts from ``least_cost``, the log10 of guesses, on.  Null and empty texts have
    no spans; texts of any length are read whole; repeated rows each get their spans; other columns are ignored.  An
    empty table gives an empty result.
    """
    costs, letters = word_costs(docs)
    rows = _judged(_scanned(docs, ["doc_id"]), costs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spans(*row, letters, least_cost) for row in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in of_text] for of_text in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span_type)], names=["doc_id", "spans"])

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.select(F.col("kept.doc_id"), "shaped", "values", "costs").mapInArrow(
        judge, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>"
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", least_cost: float = 8.0) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; null texts stay null, all other columns as they are.

    Secrets are those of :func:`find_secrets`.  Columns may have any names.
    """
    costs, letters = word_costs(docs)
    columns = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns)]
    rows = _judged(_scanned(docs, columns), costs)
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                *found, texts = (part.column(i).to_pylist() for i in range(1, 5))
                masked = [t if t is None else _masked(t, _spans(*row, letters, least_cost), mask) for *row, t in zip(*found, texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(masked, pa.string())], names=["kept", "clean"])

    given = rows.select(F.col("kept").dropFields(f"c{at}") if len(columns) > 1 else F.struct(F.lit(0)).alias("kept"), "shaped", "values", "costs", F.col(f"kept.c{at}").cast("string").alias("text"))
    given = given.withColumnRenamed(given.columns[0], "kept")
    cleaned = given.mapInArrow(clean, StructType([given.schema["kept"], StructField("clean", StringType())]))
    return cleaned.select(*[F.col("clean" if i == at else f"kept.c{i}").alias(name) for i, name in enumerate(docs.columns)])


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
