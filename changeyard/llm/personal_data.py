"""Personal data in texts: patterns propose, checks and boosted trees decide.

Addresses, card and phone numbers that pass their checks are always reported.
Looser generators also propose numbers in national phone notation and long
random-looking strings.  Boosted trees decide on those from their format and
the characters around them.  They learn without hand-made labels: a phone
number behind a country code and a string behind a word such as ``password``
are examples to learn from, and the trees see neither the code nor the word.
Parts of IP addresses, card numbers, dates and versions are examples of what is
no phone number; other numbers without a code are no examples at all.
Generated examples of common formats join those of the corpus, so that a small
corpus, or one where a kind is rare, is read with the same kinds as any other.
The threshold of each kind is the lowest at which held-out examples keep the
wanted precision.  What stands behind a secret's word needs no trees: it is
always reported.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.batches import portions
from changeyard.llm.boosting import BoostedTrees

Span = tuple[int, int]

#: Kinds with fixed rules, then kinds that the trees decide on, in order of output.
BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("national_phone", "secret")
#: Documents with candidates of a kind that its trees learn from.
SAMPLE_DOCS = 20_000
PRECISION = 0.98
#: Formats of generated examples, by kind and label: 0 stands for a digit, x for a hex digit, * for a letter or digit.
FORMATS = {
    ("national_phone", True): (
        "(000) 000-0000", "000-000-0000", "000.000.0000", "000 000 0000", "0000 000 0000", "000 0000 0000", "00000 000 000"
    ),
    ("national_phone", False): ("00.000.000", "00 000 000", "00.000.0000"),
    ("secret", True): ("x" * 32, "x" * 40, "x" * 64, "*" * 20, "*" * 32, "*" * 40, "*" * 64),
    ("secret", False): (
        "file-00-in-a-long-folder-name", "/data/part/year_0000/month_00/table", "the_long_name_of_a_column_0",
        "report-of-the-year-0000", "0" * 24, "0000-00-00_00-00-00_backup",
    ),
}
EXAMPLES_PER_FORMAT = 30

_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_MAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL = re.compile(r"(?<![0-9])\(?[0-9]{2,5}\)?[ .-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+")
_SECRET_WORD = re.compile(r"(?i)(?:token|key|secret|password|passwd|pwd|bearer)[\"']?\s*[:=]?\s*[\"']?\Z")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]\Z")
#: Grouped digits that are no phone number: addresses and versions of four parts or more, dates, named versions and book numbers.
_OTHER_NUMBER = re.compile(
    r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3,}+(?![0-9])"
    r"|(?<![0-9])(?:19|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9](?![0-9])"
    r"|(?<![0-9])[0-3]?[0-9]([-/.])[01]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])"
    r"|(?i:\bversion[ :]{0,2}|\bv)[0-9]++(?:\.[0-9]++)+"
    r"|(?i:\bis[bs]n[ :]{0,2})[0-9]++(?:[ -][0-9]++){1,4}"
)
_CONTEXT = 24


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """From each ``@``: the longest name before it that no earlier address holds, and the host behind it."""
    free = 0
    for host in _MAIL_HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in _MAIL_CHARS:
            start -= 1
        if start < host.start():
            free = host.end()
            yield start, free


def cards(text: str) -> list[Span]:
    found = ((m.span(), _digits(m[0])) for m in _CARD.finditer(text))
    return [span for span, digits in found if 16 <= len(digits) <= 19 and passes_luhn(digits)]


def base_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each base kind: leftmost matches, less those that fail their check."""
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(_is_octet(part) for part in m[0].split("."))],
        "card": cards(text),
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15],
    }


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _without_other_numbers(text: str) -> str:
    """The text with letters in place of what is known to be no phone number."""
    parts, at = [], 0
    for start, end in sorted(cards(text) + [m.span() for m in _OTHER_NUMBER.finditer(text)]):
        if end > at:
            start = max(start, at)
            parts += [text[at:start], "x" * (end - start)]
            at = end
    return "".join([*parts, text[at:]])


def overlap_with(spans: Iterable[Span]) -> Callable[[int, int], bool]:
    """A test whether a span overlaps any of ``spans``, each in logarithmic time."""
    spans = sorted(spans)
    starts, reach = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def candidates(text: str) -> list[tuple[str, Span]]:
    """What the loose generators propose, overlaps included."""
    rest = _without_other_numbers(text) if _NATIONAL.search(text) else ""
    phones = [("national_phone", m.span()) for m in _NATIONAL.finditer(rest)]
    return phones + [("secret", m.span()) for m in _SECRET.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and kinds of characters next to it."""
    found = text[span[0] : span[1]]
    size = len(found)
    counts = Counter(found)
    before, after = text[max(0, span[0] - 1) : span[0]], text[span[1] : span[1] + 1]
    return [
        size,
        sum(map(str.isdigit, found)),
        sum(map(str.isupper, found)) / size,
        sum(map(str.islower, found)) / size,
        sum(not c.isalnum() for c in found),
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        sum(a.isdigit() != b.isdigit() for a, b in zip(found, found[1:])) / size,
        float("(" in found),
        len(re.search(r"[0-9]*\Z", found)[0]),
        float(before in ("", " ", "\n")),
        float(after in ("", " ", "\n", ",", ".")),
    ]


def is_named_secret(text: str, kind: str, span: Span) -> bool:
    """Whether a candidate is a secret by the word before it."""
    return kind == "secret" and bool(_SECRET_WORD.search(text[max(0, span[0] - _CONTEXT) : span[0]]))


def examples(text: str) -> Iterator[tuple[str, bool, Span]]:
    """Candidates known to be personal or not, by what no feature looks at."""
    proposed = candidates(text)
    is_phone = overlap_with(span for kind, span in proposed if kind == "national_phone")
    for kind, span in proposed:
        if kind == "secret":
            yield kind, is_named_secret(text, kind, span), span
        elif _COUNTRY_CODE.search(text[max(0, span[0] - _CONTEXT) : span[0]]):
            yield kind, True, span
    for match in _NATIONAL.finditer(text):
        if not is_phone(*match.span()):
            yield "national_phone", False, match.span()


def generated_examples() -> list[tuple[str, bool, list[float]]]:
    """Kind, label and features of random strings in the known formats, the same ones every time."""
    draw = random.Random(11)
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    signs = {"0": digits, "x": digits + "abcdef", "*": digits + letters + letters.upper()}
    rows = []
    for (kind, label), formats in FORMATS.items():
        for form in formats * EXAMPLES_PER_FORMAT:
            fills = signs if label else {"0": digits}
            found = "".join(draw.choice(fills.get(c, c)) for c in form)
            rows.append((kind, label, features(f" {found} ", (1, 1 + len(found)))))
    return rows


class SpanClassifier:
    """Boosted trees and a threshold for each learned kind."""

    def __init__(self) -> None:
        self._kinds: dict[str, tuple[BoostedTrees, float]] = {}

    def fit(self, rows: list[tuple[str, bool, list[float]]], precision: float = PRECISION) -> SpanClassifier:
        """Every third example sets the threshold, the others grow the trees."""
        rows = sorted([*rows, *generated_examples()])
        for kind in LEARNED_KINDS:
            table = np.array([[label, *values] for k, label, values in rows if k == kind], dtype=float)
            held = np.arange(len(table)) % 3 == 0
            labels, values = table[:, 0], table[:, 1:]
            trees = BoostedTrees().fit(values[~held], labels[~held])
            chance = trees.probability(values[held])
            order = np.argsort(-chance, kind="stable")
            right = np.cumsum(labels[held][order]) / np.arange(1, held.sum() + 1)
            last_of_tie = np.append(np.diff(chance[order]) < 0, True)
            good = np.flatnonzero((right >= precision) & last_of_tie)
            # Where nearly all examples are personal, any threshold is precise; even odds are the least then.
            self._kinds[kind] = trees, max(0.5, float(chance[order][good[-1]])) if len(good) else math.inf
        return self

    def accepted(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text the secrets behind their word and the candidates at or above the threshold of their kind."""
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        proposed = [candidates(text) for text in texts]
        for kind, (trees, least) in self._kinds.items():
            spans = [(at, span) for at, row in enumerate(proposed) for k, span in row if k == kind]
            if spans:
                chance = trees.probability(np.array([features(texts[at], span) for at, span in spans]))
                for (at, span), value in zip(spans, chance):
                    if value >= least or is_named_secret(texts[at], kind, span):
                        found[at].append((kind, *span))
        return found


def find_spans(texts: list[str], classifier: SpanClassifier) -> list[list[tuple[str, int, int]]]:
    """All spans of each text, by kind in order of output, then by start.

    What the trees accept overlaps no base span; a string behind a secret's word is reported in any case.
    """
    results = []
    for text, learned in zip(texts, classifier.accepted(texts)):
        base = base_spans(text)
        spans = [(kind, *span) for kind in BASE_KINDS for span in base[kind]]
        for kind in LEARNED_KINDS:  # spans of one kind never overlap each other
            taken = overlap_with((start, end) for _, start, end in spans)
            for k, start, end in learned:
                if k == kind and (is_named_secret(text, kind, (start, end)) or not taken(start, end)):
                    spans.append((kind, start, end))
        results.append(spans)
    return results


def train_classifier(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SpanClassifier:
    """Fit on about ``sample_docs`` of the documents that hold candidates of each kind, chosen by a hash."""
    holds = {"national_phone": F.col("text").rlike(_NATIONAL.pattern), "secret": F.col("text").rlike(_SECRET.pattern)}
    numbers = docs.agg(*[F.count_if(held).alias(kind) for kind, held in holds.items()]).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = batch.column("text").to_pylist()
            found = [(kind, label, features(t, span)) for t in texts for kind, label, span in examples(t)]
            kinds, labels, values = zip(*found) if found else ((), (), ())
            columns = [pa.array(kinds, pa.string()), pa.array(labels, pa.bool_()), pa.array(values, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "label", "features"])

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    drawn = [(draw < sample_docs / max(1, numbers[kind])) & held for kind, held in holds.items()]
    rows = docs.where(drawn[0] | drawn[1]).select("text").mapInArrow(run, "kind string, label boolean, features array<double>")
    return SpanClassifier().fit([(r["kind"], r["label"], r["features"]) for r in rows.collect()])


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``doc_id, spans`` for every row with ``doc_id`` and ``text``.

    ``spans`` is an array of ``kind, start, end`` in code points, the end
    exclusive, by kind, then by start.  Spans of base kinds may overlap each
    other.  Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([text or "" for text in batch.column("text").to_pylist()], shared.value)
            spans = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, spans array<struct<kind: string, start: long, end: long>>"
    )


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """The same rows and columns with every span in ``text`` replaced by its kind, as ``[EMAIL]``.

    Of overlapping spans the first to start is replaced and takes the others
    with it.  Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = batch.column("text").to_pylist()
            found = find_spans([text or "" for text in texts], shared.value)
            values = pa.array([masked(t, s) if s else t for t, s in zip(texts, found)], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", values)

    return docs.mapInArrow(run, docs.schema)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
