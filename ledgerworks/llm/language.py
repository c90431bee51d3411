"""Language identification for texts that may mix languages.

Each word gets a score per language from its letter triples, whose frequencies
are counted over all training documents. Only languages seen with the word's
script are candidates. A Viterbi pass then labels the words so that their scores,
less a penalty for every change of language, are highest; runs of equal labels
are the spans of the text, and the language with most words is the prediction.

Defined results: texts that are null or have no letter are ``und`` with score 0,
as are all texts if nothing could be learned. Repeated training rows count as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.wordhash import Run, word_runs

UNKNOWN = "und"
TRIPLES = 1 << 16
#: Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script if it holds at least this share of the script's training words.
SCRIPT_SHARE = 0.001

#: First UTF-8 bytes of the scripts beyond ASCII; 0 is Latin, also for all other bytes.
SCRIPTS = {
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD4),
    "armenian, hebrew": range(0xD4, 0xD8),
    "arabic": range(0xD8, 0xE0),
    "south asian": range(0xE0, 0xE1),
    "georgian, ethiopic, khmer": range(0xE1, 0xE2),
    "kana": range(0xE3, 0xE4),
    "han": range(0xE4, 0xEA),
    "hangul": range(0xEA, 0xEE),
}
_SCRIPT = np.zeros(256, np.int64)
for _number, _bytes in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[list(_bytes)] = _number
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _features(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """The letter triple around each byte of the run, and the script of each word."""
    folded = _LOWER[run.data]
    before, after = np.empty_like(folded), np.empty_like(folded)
    before[1:], after[:-1] = folded[:-1], folded[1:]
    before[run.starts], after[run.ends - 1] = 32, 32
    triples = (before * np.uint32(0x9E3779B1) + folded * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    scripts = np.maximum.reduceat(_SCRIPT[run.data], run.starts) if len(run.starts) else np.zeros(0, np.int64)
    return triples, scripts


def _in_words(run: Run) -> np.ndarray:
    change = np.zeros(len(run.data) + 1, np.int8)
    change[run.starts] += 1
    change[run.ends] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: how often each letter triple, and behind these each script, occurs."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for run in word_runs(batch.column(0)):
            triples, scripts = _features(run)
            inside = _in_words(run)
            for i, (a, b) in enumerate(zip(run.at[:-1], run.at[1:], strict=True)):
                if a < b:
                    own = counts.setdefault(languages[run.first + i], np.zeros(TRIPLES + len(SCRIPTS) + 1, np.int64))
                    span = slice(run.starts[a], run.ends[b - 1])
                    np.add.at(own, triples[span][inside[span]], 1)
                    np.add.at(own, TRIPLES + scripts[a:b], 1)
    for language, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.record_batch(
            {"lang": pa.array([language] * len(seen)), "feature": pa.array(seen.astype(np.int32)), "n": pa.array(own[seen])}
        )


class Model:
    """Log-likelihoods of letter triples per language, and the candidates of each script."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        triples = counts[:TRIPLES] + 0.5
        self.triples = np.ascontiguousarray(np.log(triples / triples.sum(axis=0)).T)
        words = counts[TRIPLES:]
        allowed = words >= np.maximum(SCRIPT_SHARE * words.sum(axis=1, keepdims=True), 1)
        allowed[~allowed.any(axis=1)] = True
        self.barred = np.where(allowed, 0.0, -1000.0)

    def word_scores(self, run: Run) -> np.ndarray:
        """Score of every word of the run (rows) in every language (columns)."""
        triples, scripts = _features(run)
        scores = np.empty((len(run.starts), len(self.languages)))
        sums = np.zeros(len(triples) + 1)
        for k, table in enumerate(self.triples):
            np.cumsum(table[triples], out=sums[1:])
            scores[:, k] = sums[run.ends] - sums[run.starts]
        return scores + self.barred[scripts]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """Learn from all rows with a language. The model's size depends on the number of languages only."""
    labelled = docs.select(text, lang).where(F.col(lang).isNotNull())
    counted = labelled.mapInArrow(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((TRIPLES + len(SCRIPTS) + 1, len(languages)))
    counts[found["feature"], np.searchsorted(languages, found["lang"])] = found["n"]
    return Model(languages, counts)


def label_words(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, with a penalty for each change."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, best : best + 1], axis=0, out=gain[1:])
    ends = gain.max() + (gain[-1] - gain).max()
    if ends <= penalty and (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty:
        # No stretch in another language makes up for a change, nor do the first and the last together.
        return np.full(len(scores), best)
    value, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        at, least = value.index(top), top - penalty
        came.append([at if v < least else k for k, v in enumerate(value)])
        value = [(least if v < least else v) + s for v, s in zip(value, row, strict=True)]
    labels = [value.index(max(value))]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def _judge(scores: np.ndarray, languages: list[str]) -> tuple[str, float, list[dict]]:
    labels = label_words(scores)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]))
    spans = [{"start": a, "end": b, "lang": languages[labels[a]]} for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    share = np.bincount(labels, minlength=len(languages)) / len(labels)
    winner = int(share.argmax())
    others = np.delete(scores, winner, axis=1)[labels == winner].sum(axis=0)
    margin = scores[labels == winner, winner].sum() - others.max() if others.size else np.inf
    return languages[winner], float(share[winner] / (1 + np.exp(-np.clip(margin, -50, 50)))), spans


def identify(docs: DataFrame, model: Model | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score, spans (words start to end, and their language)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for run in word_runs(batch.column(1)):
                scores = model.word_scores(run) if model else None
                letters = np.concatenate(([0], np.cumsum(_LETTER[run.data])))
                for a, b in zip(run.at[:-1], run.at[1:], strict=True):
                    known = False
                    if model and a < b:
                        start, end = run.starts[a], run.ends[b - 1]
                        known = letters[end] > letters[start] or any(map(str.isalpha, run.data[start:end].tobytes().decode()))
                    rows.append(_judge(scores[a:b], model.languages) if known else (UNKNOWN, 0.0, []))
            named, scored, spans = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(named, pa.string()), pa.array(scored, pa.float64()), pa.array(spans, pa.list_(span))],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    )
