"""License notices inside documents, found by MinHash and verified by containment.

A document's words are read in windows that begin at every word and are less
than twice as long as the notice sought.  Each band is the minimum of the
shingles in a random order.  A window with a notice, or with 80 % of its
shingles, shares over a third of all shingles with it, so each band meets with
at least that probability, and all thirty-two miss less than once in a
million.  What the bands retrieve is verified exactly: the notice is there if
the window holds at least 80 % of its distinct shingles.  The version in a notice must be there to the digit, since it is but
one word of many.  Notices that do not
have that many anywhere in the text are not looked for.  Where several notices
fit one place, the one that shares most words with it is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.license_texts import NOTICES, common_notices

__all__ = ["NOTICES", "find_notices", "index_notices", "scan_licenses"]

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 32
#: Windows of a text that are compared at a time.
BLOCK = 1 << 15

_WORD = re.compile(r"[^\W_]+")
_VERSION = re.compile(r"-([0-9]+)\.([0-9]+)")
_SPREAD = np.random.default_rng(7).integers(0, 1 << 63, size=BANDS, dtype=np.uint64) | np.uint64(1)


def _word_hashes(words: list[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    count = len(words) - size + 1
    found = np.zeros(max(count, 0), np.uint64)
    for place in range(size if count > 0 else 0):
        found = (found ^ words[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def _version_words(license: str, text: str) -> list[str]:
    """The numbers of a license's version that its wording names."""
    version = _VERSION.search(license)
    return [n for n in version.groups() if n in _WORD.findall(text.lower())] if version else []


class NoticeIndex:
    """MinHash bands of the notices with one shingle size and one window length."""

    def __init__(self, size: int, window: int, notices: dict[tuple[str, str], np.ndarray]) -> None:
        self.size, self.window = size, window
        self.notices = {notice: np.unique(shingles) for notice, shingles in notices.items()}
        self._bands = {notice: (s * _SPREAD[:, None]).min(axis=1, keepdims=True) for notice, s in self.notices.items()}
        self._versions = {notice: _word_hashes(_version_words(*notice)) for notice in notices}
        self._known = np.unique(np.concatenate([*self.notices.values()]))

    def present(self, shingles: np.ndarray) -> list[tuple[str, str]]:
        """Notices that have enough of their shingles somewhere in a text."""
        at = np.minimum(np.searchsorted(self._known, shingles), len(self._known) - 1)
        seen = np.unique(at[self._known[at] == shingles])
        if not len(seen):
            return []
        return [n for n, own in self.notices.items() if np.isin(own, self._known[seen]).mean() >= CONTAINMENT]

    def has_version(self, notice: tuple[str, str], words: np.ndarray) -> bool:
        """Whether the words of a place hold every number of the notice's version."""
        return bool(np.isin(self._versions[notice], words).all())

    def candidates(self, shingles: np.ndarray, notices: list[tuple[str, str]]) -> Iterator[tuple[tuple[str, str], int]]:
        """Those of ``notices`` and the starts of the windows that share a band with them."""
        for start in range(0, len(shingles) if notices else 0, BLOCK):
            mins = shingles[start : start + BLOCK + self.window - 1] * _SPREAD[:, None]
            count = min(BLOCK, len(shingles) - start)
            step = 1
            while step < self.window:
                np.minimum(mins[:, :-step], mins[:, step:], out=mins[:, :-step])
                step *= 2
            for notice in notices:
                for at in np.flatnonzero((mins[:, :count] == self._bands[notice]).any(axis=0)):
                    yield notice, start + int(at)


def index_notices(notices: Iterable[tuple[str, str]]) -> list[NoticeIndex]:
    """Notices with fewer words than a shingle are one shingle; others share a window with those of similar length."""
    groups: dict[tuple[int, int], dict[tuple[str, str], np.ndarray]] = {}
    for license, text in notices:
        words = _word_hashes(_WORD.findall(text.lower()))
        if len(words):
            size = min(SHINGLE_WORDS, len(words))
            shingles = _shingles(words, size)
            groups.setdefault((size, 1 << (len(shingles) - 1).bit_length()), {})[license, text] = shingles
    return [NoticeIndex(*key, group) for key, group in groups.items()]


def find_notices(text: str, indexes: list[NoticeIndex]) -> list[tuple[str, int, int, float]]:
    """``(license, start, end, containment)`` of each place of a notice, in code points, in order."""
    places = list(_WORD.finditer(text))
    words = _word_hashes([m[0].lower() for m in places])
    shingled = {size: _shingles(words, size) for size in {index.size for index in indexes}}
    fits: list[tuple[int, float, str, int, int]] = []  # words in common, containment, license, first and last word
    for index in indexes:
        shingles = shingled[index.size]
        present = index.present(shingles)
        own = {notice: np.flatnonzero(np.isin(shingles, index.notices[notice])) for notice in present}
        spots: dict[tuple[str, str], list[tuple[int, float, str, int, int]]] = {notice: [] for notice in present}
        for notice, at in index.candidates(shingles, present):
            first, last = np.searchsorted(own[notice], (at, at + index.window))
            inside = own[notice][first:last]
            common = len(np.unique(shingles[inside]))
            share = common / len(index.notices[notice])
            if share < CONTAINMENT:
                continue
            place = common + index.size - 1, share, notice[0], int(inside[0]), int(inside[-1]) + index.size - 1
            if not index.has_version(notice, words[place[3] : place[4] + 1]):
                continue
            known = spots[notice]
            if not known or known[-1][4] < place[3]:
                known.append(place)
            elif share > known[-1][1]:  # windows around one place: the one that holds most of it counts
                known[-1] = place
        fits += [place for known in spots.values() for place in known]
    taken = np.zeros(len(places), bool)
    found = []
    for _, share, license, first, last in sorted(fits, key=lambda f: (-f[0], -f[1], f[2:])):
        if not taken[first : last + 1].any():
            taken[first : last + 1] = True
            found.append((license, places[first].start(), places[last].end(), share))
    return sorted(found)


def scan_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, license, start, end, containment``: every license notice in every whole text.

    ``notices`` are pairs of license and wording, by default those of the common licenses.

    Needs ``doc_id`` and ``text``; ``start`` and ``end`` are code points, the
    end exclusive.  Case, punctuation and white space do not matter.  Null
    and empty texts and texts without a notice give no row; repeated rows
    give their notices each.
    """
    given = common_notices() if notices is None else list(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = index_notices(given)
        for batch in batches:
            of, rows = [], []
            for at, text in enumerate(batch.column("text")):
                hits = find_notices(text.as_py(), indexes)
                rows.extend(hits)
                of.extend([at] * len(hits))
            names, starts, ends, shares = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(names, pa.string())]
            columns += [pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "start", "end", "containment"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {doc_id}, license string, start long, end long, containment double")
