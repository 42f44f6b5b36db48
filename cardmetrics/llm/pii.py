"""Personal data in texts: exact patterns, and a semi-Markov random field for what they miss.

Mail addresses, IP addresses, card numbers and phone numbers that match a fixed
pattern are always found. The random field learns from those matches how such
data look as whole spans (shape, number of digits, check digit, punctuation) and
finds variants that the patterns are too strict for, such as phone numbers
without a country code. It looks at runs of neighbouring words that have a digit
or an ``@`` and weighs all divisions of each run into words without meaning and
spans of at most ``MAX_WORDS`` words with a kind, boundaries and kinds together.
A span counts if it is likely over all divisions, whatever else the run holds.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmetrics.llm import text_arrays

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 6
#: The random field is fitted on this many of the most frequent forms of runs.
FIT_FORMS = 400
#: The least probability of a span that the field adds; over one half, so that no two of them overlap.
LEAST_PROBABILITY = 0.6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A number is never entered in its middle, where it could not match either.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]+")
#: Country codes have one digit (1, 7), two or three.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]*")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts twice, by its digit sum."""
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[::-2])) + sum(twice[int(x)] for x in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from their ``@``, so that long words without one cost nothing extra."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = done + len(text[done:at].rstrip(_LOCAL))
        if domain and start < at:
            yield Span(start, 0, domain.end())
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by start and then kind."""
    found = list(_emails(text))
    found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = _NO_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(match.start(), 2, match.end()))
    found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


_MARKED = re.compile(r"[0-9@]+")
_EDGES = ".,;:!?\"'<>[]{}"


def marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or ``@``, as the words' starts and ends without outer punctuation."""
    run: list[tuple[int, int]] = []
    done = 0
    for match in _MARKED.finditer(text):
        if match.start() < done:
            continue
        start, end = match.span()
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if run and start != done + 1:
            yield run
            run = []
        word = text[start:end]
        run.append((end - len(word.lstrip(_EDGES)), start + len(word.rstrip(_EDGES))))
        done = end
    if run:
        yield run


def _form(text: str) -> str:
    """A span with its letters and digits made alike: runs of letters shrink to one."""
    return re.sub("[A-Z]+", "A", re.sub("[^\\W\\d_A-Z]+", "a", re.sub("[0-9]", "9", text)))


def span_features(text: str) -> list[str]:
    """What the random field knows about a whole candidate span."""
    digits = _NO_DIGITS.sub("", text)
    form = _form(text)
    return [f"digits {min(len(digits), 20)}", f"marks {''.join(sorted(set(form)))}", f"dots {min(text.count('.'), 4)}",
            f"groups {re.sub('9+', '9', form)[:12]}", f"last {form[-4:]}", f"first {form[:2]}",
            f"check digit {len(digits) >= 14 and passes_luhn(digits)}"]


Candidates = list[tuple[int, int, list[str]]]


def _candidates(words: list[str]) -> Candidates:
    """Every span of up to ``MAX_WORDS`` words with its features."""
    return [(i, j, span_features(" ".join(words[i:j]))) for j in range(1, len(words) + 1)
            for i in range(max(0, j - MAX_WORDS), j)]


class SpanField:
    """A semi-Markov conditional random field over runs of words.

    A run is divided into single words without a kind (label 0) and spans with
    one; each span scores by its features, and each label by the one before it.
    """

    labels = range(len(KINDS) + 1)

    def __init__(self) -> None:
        self.weights: dict[tuple[str, int], float] = {}
        self.steps = np.zeros((len(self.labels), len(self.labels)))

    def _scores(self, run: Candidates) -> dict[tuple[int, int], np.ndarray]:
        known = self.weights
        return {(i, j): np.array([sum(known.get((x, y), 0.0) for x in features) if y or j == i + 1 else -np.inf
                                  for y in self.labels]) for i, j, features in run}

    def _forward(self, scores: dict, size: int) -> np.ndarray:
        total = np.full((size + 1, len(self.labels)), -np.inf)
        total[0, 0] = 0.0
        for j in range(1, size + 1):
            ways = [np.logaddexp.reduce(total[i][:, None] + self.steps, axis=0) + scores[i, j] for i in range(max(0, j - MAX_WORDS), j)]
            total[j] = np.logaddexp.reduce(ways, axis=0)
        return total

    def _backward(self, scores: dict, size: int) -> np.ndarray:
        total = np.full((size + 1, len(self.labels)), -np.inf)
        total[size] = 0.0
        for i in range(size - 1, -1, -1):
            ways = [np.logaddexp.reduce(self.steps + scores[i, j] + total[j], axis=1) for j in range(i + 1, min(size, i + MAX_WORDS) + 1)]
            total[i] = np.logaddexp.reduce(ways, axis=0)
        return total

    def fit(self, examples: list[tuple[list[str], list[tuple[int, int, int]], float]], passes: int = 40, rate: float = 0.5) -> None:
        """Raise the likelihood of ``examples``: words, their true spans (first word, end, label) and a weight."""
        runs = [(_candidates(words), len(words), truth, weight) for words, truth, weight in examples]
        power: dict = {}
        for _ in range(passes):
            change: dict[tuple[str, int], float] = {}
            moves = np.zeros_like(self.steps)
            for run, size, truth, weight in runs:
                scores = self._scores(run)
                ahead, behind = self._forward(scores, size), self._backward(scores, size)
                whole = np.logaddexp.reduce(ahead[size])
                before = 0
                for i, j, label in truth:
                    moves[before, label] += weight
                    before = label
                true = set(truth)
                for i, j, features in run:
                    likely = np.exp(ahead[i][:, None] + self.steps + scores[i, j] + behind[j] - whole)
                    moves -= weight * likely
                    for label, chance in enumerate(likely.sum(axis=0)):
                        if gap := ((i, j, label) in true) - chance:
                            for x in features:
                                change[x, label] = change.get((x, label), 0.0) + weight * gap
            for key, gap in change.items():
                gap -= 1e-3 * self.weights.get(key, 0.0)
                power[key] = power.get(key, 1e-8) + gap * gap
                self.weights[key] = self.weights.get(key, 0.0) + rate * gap / math.sqrt(power[key])
            self.steps += 0.1 * moves / max(1.0, np.abs(moves).max())

    def spans(self, words: list[str]) -> list[tuple[int, int, int]]:
        """The spans with a kind (first word, end, label) that are likely enough, each by itself."""
        size, scores = len(words), self._scores(_candidates(words))
        ahead, behind = self._forward(scores, size), self._backward(scores, size)
        whole, found = np.logaddexp.reduce(ahead[size]), []
        for (i, j), score in scores.items():
            likely = np.logaddexp.reduce(ahead[i][:, None] + self.steps, axis=0) + score + behind[j] - whole
            label = int(likely[1:].argmax()) + 1
            if likely[label] >= math.log(LEAST_PROBABILITY):
                found.append((i, j, label))
        return found


def _true_spans(run: list[tuple[int, int]], found: list[Span]) -> list[tuple[int, int, int]] | None:
    """The pattern matches in terms of a run's words; none if a match ends within a word."""
    starts, ends = {a: i for i, (a, _) in enumerate(run)}, {b: i + 1 for i, (_, b) in enumerate(run)}
    spans, covered = [], 0
    for span in found:
        if run[0][0] <= span.start < run[-1][1]:
            if span.start not in starts or span.end not in ends or starts[span.start] < covered:
                return None
            i, j = starts[span.start], ends[span.end]
            spans += [(k, k + 1, 0) for k in range(covered, i)] + [(i, j, span.kind + 1)]
            covered = j
    return spans + [(k, k + 1, 0) for k in range(covered, len(run))]


def _without_country(words: list[str]) -> list[str]:
    """The words of a phone number less its country code; none if only digits are left, as any number has them."""
    rest = _COUNTRY.sub("", " ".join(words), count=1)
    return [] if rest.isdigit() else rest.split()


def _holds(words: list[str], truth: list[tuple[int, int, int]], forms: set[str]) -> bool:
    """Whether neighbouring words outside all true spans have one of ``forms``."""
    plain = {i for i, _, label in truth if not label}
    return any(_form(" ".join(words[i:j])) in forms for i in plain for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1)
               if plain.issuperset(range(i, j)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def fit_field(docs: DataFrame, most: int = FIT_FORMS) -> SpanField:
    """A random field fitted on the ``most`` most frequent forms that marked runs take in all ``docs``.

    Its truth are the pattern matches. Phone numbers also count without their
    country code, which the pattern requires. Runs in which such a number may
    stand by itself are no examples of words without meaning and are left out,
    however many there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (x for _, texts in text_arrays.slices(batch, batch.column("text")) for x in texts.to_pylist()):
                if text and _MARKED.search(text):
                    found = pattern_spans(text)
                    for words in marked_runs(text):
                        if len(words) <= 2 * MAX_WORDS and (truth := _true_spans(words, found)) is not None:
                            example = "\t".join(text[a:b] for a, b in words)
                            rows.append((_form(example), example, ",".join(f"{i}:{j}:{k}" for i, j, k in truth)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (zip(*rows) if rows else [[]] * 3)],
                                             ["form", "example", "truth"])

    common = (_texts(docs).mapInArrow(run, "form string, example string, truth string").groupBy("form", "truth")
              .agg(F.count("*").alias("uses"), F.min("example").alias("example"))
              .orderBy(F.desc("uses"), "form", "truth").limit(most).collect())
    examples, bare = [], []
    for row in common:
        words = row["example"].split("\t")
        truth = [tuple(map(int, span.split(":"))) for span in row["truth"].split(",")]
        weight = 1 + math.log(row["uses"])
        examples.append((words, truth, weight))
        for i, j, label in truth:
            if label == KINDS.index("phone") + 1 and (rest := _without_country(words[i:j])):
                bare.append((rest, [(0, len(rest), label)], weight))
    forms = {_form(" ".join(words)) for words, _, _ in bare}
    field = SpanField()
    field.fit([x for x in examples if not _holds(x[0], x[1], forms)] + bare)
    return field


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and all spans: those and what the field adds elsewhere, in order."""
    if not _MARKED.search(text):
        return [], []
    base = pattern_spans(text)
    spans = list(base)
    for run in marked_runs(text):
        for i, j, label in field.spans([text[a:b] for a, b in run]):
            start, end = run[i][0], run[j - 1][1]
            if all(end <= x.start or x.end <= start for x in base):
                spans.append(Span(start, label - 1, end))
    return base, sorted(spans)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[x.kind]}:{x.start}:{x.end}" for x in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: pattern matches by kind, their digest, and all ``spans``.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by
    commas. A null text counts as empty.
    """
    field = fit_field(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in (part for whole in batches for part in text_arrays.slices(whole, whole.column("text"))):
            found = [find_spans(text or "", field) for text in texts.to_pylist()]
            counts = [pa.array([sum(x.kind == kind for x in base) for base, _ in found], pa.int64()) for kind in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array([_listed(x) for _, x in found], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return _texts(docs).mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"<{KINDS[span.kind]}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all personal data in ``text`` masked; null texts stay null."""
    field = fit_field(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in (part for whole in batches for part in text_arrays.slices(whole, whole.column("row").field("text"))):
            masked = [text and mask(text, find_spans(text, field)[1]) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(masked, pa.string())], ["row", "masked"])

    rows = docs.select(F.struct("*").alias("row"))
    masked = rows.mapInArrow(run, StructType([*rows.schema]).add("masked", "string"))
    return masked.select(*(F.col("masked").alias(x) if x == "text" else F.col(f"row.`{x}`") for x in docs.columns))
