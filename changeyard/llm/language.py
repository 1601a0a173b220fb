"""Language of a text by how well it compresses with each language's own words.

For each language a sample of labelled texts serves as a raw zstandard
dictionary.  A text is encoded with every dictionary; the smallest result
names the language.  A text does not really look like any of them if the margin
to the second smallest is narrow, or if the text compresses clearly worse than
labelled texts of its length do with a dictionary that does not hold them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.batches import portions

#: Bytes of labelled text in each dictionary.
DICTIONARY_BYTES = 1 << 16
#: Labelled documents of each language that the dictionaries are drawn from.
SAMPLE_DOCS = 800
#: Characters taken from each of these.
EXCERPT = 400
#: Texts are encoded in parts of this size, so that a long text does not become its own dictionary.
PART_BYTES = 2048
#: Goes before each part; zstandard stores what it cannot shorten as it is, which would hide matches in a short text.
PADDING = b" " * 96
#: A margin below this share of the second smallest size is a rejection.
LEAST_MARGIN = 0.002
#: Shorter texts can have no margin in any language, so that theirs says nothing against them.
TELLING_CHARS = 256
#: Lengths in bytes at which labelled texts are held against the dictionary; shorter texts say too little to be rejected.
LENGTHS = tuple(1 << n for n in range(4, 12))
#: Parts of a sample that are held out in turn, and pieces of each length taken from a part.
FOLDS, PIECES = 8, 25
#: A text this much larger than 99 of 100 labelled ones is in another language.
MOST_EXCESS = 1.07
UNDETERMINED = "und"

#: Numbers, keys and addresses, which belong to no language.
_NO_WORD = re.compile(r"[^\s]*[0-9@][^\s]*")


def language_samples(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """Excerpts of about ``sample_docs`` documents of each language (columns ``doc_id``, ``text``, ``lang``).

    The sample is chosen by a hash of ``doc_id``.  It is the only text that
    reaches Spark's driver.  Languages come in order of their number of documents.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    numbers = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not numbers:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in numbers.items() for x in (lang, min(1.0, sample_docs / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    parts: dict[str, list[str]] = {lang: [] for lang in sorted(numbers, key=lambda x: (-numbers[x], x))}
    drawn = usable.where(draw < share[F.col("lang")]).select("doc_id", "lang", F.substring("text", 1, excerpt).alias("part"))
    for row in sorted(drawn.collect(), key=lambda r: (r["doc_id"] is not None, *r)):  # ids may be null
        parts[row["lang"]].append(row["part"])
    return {lang: "\n".join(dict.fromkeys(texts)).lower().encode()[-DICTIONARY_BYTES:] for lang, texts in parts.items()}


def _encoder(sample: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_LAZY2, min_match=3, write_content_size=0, write_dict_id=0
    )
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def _size(encoder: zstandard.ZstdCompressor, data: bytes) -> int:
    return sum(len(encoder.compress(PADDING + data[i : i + PART_BYTES])) for i in range(0, len(data), PART_BYTES))


def usual_rates(samples: dict[str, bytes]) -> dict[str, list[tuple[int, float]]]:
    """For each language lengths and the compressed share that 99 of 100 held-out pieces of that length stay below."""
    found: dict[str, list[tuple[int, float]]] = {}
    for lang, sample in samples.items():
        rates: dict[int, list[float]] = {length: [] for length in LENGTHS}
        step = len(sample) // FOLDS
        for start in range(0, step * FOLDS, step or 1):
            held, encoder = sample[start : start + step], _encoder(sample[:start] + sample[start + step :])
            for length in LENGTHS:
                last = len(held) - length
                for at in np.unique(np.linspace(0, last, PIECES).astype(int)) if last >= 0 else ():
                    rates[length].append(_size(encoder, held[at : at + length]) / length)
        found[lang] = [(length, float(np.quantile(r, 0.99))) for length, r in rates.items() if r]
    return found


class CompressionClassifier:
    """Names the language whose dictionary encodes a text best."""

    def __init__(self, samples: dict[str, bytes], rates: dict[str, list[tuple[int, float]]]) -> None:
        self.languages = list(samples)
        self._encoders = [_encoder(sample) for sample in samples.values()]
        self._rates = [np.log(np.array(rates[lang])).T if rates[lang] else None for lang in samples]

    def classify(self, text: str) -> tuple[str, float, bool]:
        """The language, the margin, from 0 to 1, by which it beats the second best, and whether the text fits it."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = text.lower().encode()
        sizes = np.array([_size(e, data) for e in self._encoders], dtype=float)
        order = np.argsort(sizes, kind="stable")
        best = int(order[0])
        second = sizes[order[1]] if len(order) > 1 else len(data) + 1.0
        fits = self._fits(best, len(data), sizes[best])
        if not fits:
            words = _NO_WORD.sub("", text).lower().encode()
            fits = len(words) < len(data) and self._fits(best, len(words), _size(self._encoders[best], words))
        return self.languages[best], float(max(0.0, 1 - sizes[best] / second)), fits

    def _fits(self, at: int, length: int, size: float) -> bool:
        """Whether labelled texts of this length in a language get about as large."""
        if length < LENGTHS[0] or self._rates[at] is None:
            return True
        return bool(size / length <= MOST_EXCESS * np.exp(np.interp(np.log(length), *self._rates[at])))


def _classified(texts: pa.Array, classifier: CompressionClassifier, least_margin: float) -> list[pa.Array]:
    """Language, score and acceptance of each text."""
    found = [classifier.classify(text.as_py() or "") for text in texts]
    accepted = [
        fits and (score >= least_margin or length < TELLING_CHARS)
        for (_, score, fits), length in zip(found, pa.compute.utf8_length(texts).to_pylist())
    ]
    names, scores = [f[0] for f in found], [f[1] for f in found]
    return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]


def identify_languages(docs: DataFrame, samples: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row with ``doc_id`` and ``text``.

    ``lang_pred`` is a language of ``samples``, or ``und`` where the text is
    null or has no letter, and for every text if there are no samples; then
    ``score`` is 0.  ``score`` is the margin by which the best dictionary
    beats the second best.  ``accepted`` is false for ``und``, for narrow
    margins of texts long enough to have one, and for texts that compress
    clearly worse than labelled ones of the language and length.  Equal sizes go to the language
    that comes first in ``samples``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((samples, usual_rates(samples)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(*shared.value)
        for batch in batches:
            columns = [batch.column("doc_id"), *_classified(batch.column("text"), classifier, least_margin)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, lang_pred string, score double, accepted boolean"
    )


def keep_identified(docs: DataFrame, samples: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The rows whose language is accepted, with all their columns; ``lang`` becomes the language found."""
    shared = docs.sparkSession.sparkContext.broadcast((samples, usual_rates(samples)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(*shared.value)
        for batch in portions(batches):
            names, _, accepted = _classified(batch.column("text"), classifier, least_margin)
            yield batch.set_column(batch.schema.get_field_index("lang"), "lang", names).filter(accepted)

    return docs.mapInArrow(run, docs.schema)
