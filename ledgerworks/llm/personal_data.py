"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns with checks (address parts, Luhn digits, length) find what is
written in the usual form. A character tagger, trained on spans that the patterns
label in a bounded sample of documents and on respelled copies of them, adds what
is written otherwise, such as phone numbers without a plus sign. It reads
overlapping windows around digits and at signs, also those spelled "[at]", "(at)"
or "at" before a dotted name; the label scores of all windows over a character are
averaged and each stretch is decoded as a whole. Text without these is not tagged.

Defined results: null and empty texts have no spans. If the sample has no
personal data, only the patterns are used. Repeated rows have equal results.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: The look-behinds change no match; they keep the search linear in long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_TRIGGER = re.compile(r"[0-9@]")
#: At signs in words, with the domain after them.
_SPELLED_AT = r"(?:[\[(]at[\])]\s?|\sat\s(?=[A-Za-z0-9-]+\.[A-Za-z0-9]))[A-Za-z0-9.-]*"
_TAGGER_TRIGGER = re.compile(rf"[0-9@]|{_SPELLED_AT}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, found from the at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) by kind as in KINDS, then by start; ends exclusive, in code points."""
    if not _TRIGGER.search(text):
        return []
    found: list[Span] = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


WINDOW, STEP, MARGIN = 64, 32, 24
#: The longest local part of an e-mail address.
LOCAL_PART = 64
#: Character classes: each of these has its own; then lower and upper case letters, digits, and the rest.
_OWN = "@.-_+()[] \n:/,adot"
_N_CLASSES = len(_OWN) + 5
_CLASS = np.full(128, len(_OWN) + 3)
for _c in range(128):
    if chr(_c).isalnum():
        _CLASS[_c] = len(_OWN) + (2 if chr(_c).isdigit() else int(chr(_c).isupper()))
    if chr(_c) in _OWN:
        _CLASS[_c] = _OWN.index(chr(_c))


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CLASS[np.minimum(points, 127)], len(_OWN) + 4)


def _respelled(kind: str, found: str, rng: random.Random) -> str:
    """The same data in an unusual spelling."""
    if kind == "email":
        return found.replace("@", rng.choice([" @ ", "[at]", "(at)", " at "]))
    if kind == "phone":
        return found.lstrip("+") if rng.random() < 0.5 else "00" + found.lstrip("+")
    return found.replace(".", " . ") if kind == "ip" else ".".join(re.findall(".{1,4}", found))


def _training_windows(texts: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and at signs, also spelled ones, with a label per character: 0, or 1 + the kind."""
    rng, chars, labels = random.Random(seed), [], []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: s[1:])
        for respell in (False, True):
            pieces, truth, upto = [], [], 0
            for kind, a, b in spans:
                if a < upto:
                    continue
                shown = _respelled(kind, text[a:b], rng) if respell else text[a:b]
                pieces += (text[upto:a], shown)
                truth += [0] * (a - upto) + [1 + KINDS.index(kind)] * len(shown)
                upto = b
            whole = "".join(pieces) + text[upto:]
            truth += [0] * (len(whole) - len(truth))
            classes, last = _classes(whole), -WINDOW
            for m in _TAGGER_TRIGGER.finditer(whole):
                start = min(max(0, m.start() - rng.randrange(8, WINDOW - 8)), len(whole) - WINDOW)
                if start >= 0 and m.start() >= last + STEP // 2:
                    chars.append(classes[start : start + WINDOW])
                    labels.append(truth[start : start + WINDOW])
                    last = m.start()
    return np.array(chars).reshape(-1, WINDOW), np.array(labels, int).reshape(-1, WINDOW)


def fit(docs: DataFrame, sample: int = 400, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> Tagger | None:
    """Train on at most ``sample`` documents that contain an at sign or a long run of digits.

    The documents with the smallest hashes of their ids are taken.
    """
    given = docs.select(F.xxhash64(doc_id).alias("draw"), F.col(text).alias("text"))
    likely = F.col("text").rlike("@|[0-9]{3}")
    # The draws are chosen first, so that only texts of the sample leave the tasks.
    draws = [r["draw"] for r in given.where(likely).select("draw").orderBy("draw").limit(sample).collect()]
    chosen = given.where((F.col("draw") <= draws[-1]) & likely) if draws else given.limit(0)
    texts = [r["text"] for r in chosen.orderBy("draw", "text").limit(sample).collect()]
    chars, labels = _training_windows(texts, seed)
    if not labels.any():
        return None
    tagger = Tagger(_N_CLASSES, 1 + len(KINDS), seed=seed)
    tagger.fit(chars, labels)
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """Stretches of text within reach of a digit or at sign, also a spelled one."""
    joined: list[list[int]] = []
    for m in _TAGGER_TRIGGER.finditer(text):
        before = MARGIN if len(m[0]) == 1 else LOCAL_PART
        start, end = max(0, m.start() - before), min(len(text), m.end() + MARGIN)
        if joined and start <= joined[-1][1]:
            joined[-1][1] = end
        else:
            joined.append([start, end])
    return [(a, b) for a, b in joined]


def _scores(texts: list[str], tagger: Tagger) -> Iterator[tuple[int, int, np.ndarray]]:
    """(text, start, label scores) of every stretch, averaged over its overlapping windows."""
    held: list[tuple[int, int, np.ndarray]] = []

    def scored() -> Iterator[tuple[int, int, np.ndarray]]:
        places = [(k, at) for k, (_, _, c) in enumerate(held) for at in range(0, max(1, len(c) - STEP), STEP)]
        windows = np.full((len(places), WINDOW), _OWN.index(" "))
        for row, (k, at) in enumerate(places):
            piece = held[k][2][at : at + WINDOW]
            windows[row, : len(piece)] = piece
        sums = [np.zeros((len(c), 1 + len(KINDS)), np.float32) for _, _, c in held]
        weights = [np.zeros((len(c), 1), np.float32) for _, _, c in held]
        central = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(np.float32)
        for (k, at), scores in zip(places, tagger.emissions(windows), strict=True):
            n = min(WINDOW, len(sums[k]) - at)
            sums[k][at : at + n] += (scores * central)[:n]
            weights[k][at : at + n] += central[:n]
        for (i, start, _), total, weight in zip(held, sums, weights, strict=True):
            yield i, start, total / weight

    size = 0
    for i, text in enumerate(texts):
        for a, b in _stretches(text):
            held.append((i, a, _classes(text[a:b])))
            size += b - a
            if size > 30_000:
                yield from scored()
                held, size = [], 0
    if held:
        yield from scored()


def _tagged(text: str, start: int, labels: np.ndarray) -> Iterator[Span]:
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        found = text[start + a : start + b]
        lead = len(found) - len(found.lstrip())
        found = found.strip()
        if labels[a] and _plausible(KINDS[labels[a] - 1], found):
            yield KINDS[labels[a] - 1], start + a + lead, start + a + lead + len(found)


def _plausible(kind: str, found: str) -> bool:
    """What any spelling of a kind must hold."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        return bool(re.search(r"@|\bat\b", found)) and "." in found
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def find_personal_data(docs: DataFrame, tagger: Tagger | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, by_pattern and by_tagger (spans: kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = part.column(1).fill_null("").to_pylist()
                fixed = [pattern_spans(t) for t in texts]
                added: list[list[Span]] = [[] for _ in texts]
                if shared.value:
                    for i, start, scores in _scores(texts, shared.value):
                        if scores[:, 1:].max() > scores[:, 0].min():
                            for new in _tagged(texts[i], start, shared.value.decode(scores)):
                                if all(new[2] <= a or new[1] >= b for _, a, b in fixed[i]):
                                    added[i].append(new)
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans], pa.list_(span))
                           for spans in (fixed, added)]
                yield pa.record_batch([part.column(0), *columns], names=["doc_id", "by_pattern", "by_tagger"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(find, f"doc_id long, by_pattern {spans}, by_tagger {spans}")
