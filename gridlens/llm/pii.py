"""Personal data in documents, with weak labelers that learn how far to trust each other.

Strict patterns find e-mail and network addresses, payment cards and phone
numbers.  Other numbers may be personal too.  Labelers that look at their
form, at known prefixes and at the words before them vote on every candidate;
expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and a classifier fitted to its verdicts decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import slices

#: Kinds in the order in which they are listed; the last is for numbers that only the classifier can accept.
KINDS = ["email", "ip", "card", "phone", "number"]
LABELERS = ["form", "prefix", "context"]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")

#: Words that announce personal numbers and addresses, and words that announce other numbers.
PERSONAL = re.compile(r"\b(?:tel|telefon|phone|mobile|mobil|fax|call|contact|mail|e-mail|email|card|iban|account|konto|ssn|passport|teléfono|téléphone)\b", re.IGNORECASE)
IMPERSONAL = re.compile(r"\b(?:isbn|issn|doi|version|order|invoice|page|total|hash|commit|build|id|no|nr)\b", re.IGNORECASE)
#: Common endings of host names in addresses of persons.
TOP_DOMAINS = frozenset("com org net edu gov info de fr es uk it nl ch at be eu io".split())


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [int(d) if place % 2 == 0 else sum(divmod(2 * int(d), 10)) for place, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the four patterns as (number of the kind, start, end), by kind and from left to right."""
    found, last = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((0, start, last))
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, match.start(), match.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """The strict spans, then other numbers that overlap none of them."""
    found = strict_spans(text)
    taken = sorted((start, end) for _, start, end in found)
    place = 0
    for match in NUMBER.finditer(text):
        while place < len(taken) and taken[place][1] <= match.start():
            place += 1
        if place == len(taken) or taken[place][0] >= match.end():
            found.append((4, match.start(), match.end()))
    return found


def votes(text: str, kind: int, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says: 1 personal, 0 not, -1 nothing."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    groups = len(re.findall("[0-9]+", value))
    if kind == 0:
        form, prefix = 1, int(value.rpartition(".")[2].lower() in TOP_DOMAINS)
    elif kind == 1:
        form, prefix = 1, 0 if value.startswith(("0.", "127.", "255.")) else -1
    else:
        form = 1 if 2 <= groups <= 6 else 0 if len(value) > 15 and not passes_luhn(_digits(value)) else -1
        prefix = 1 if value.startswith(("+", "00", "(0", "0")) else -1
    context = 1 if PERSONAL.search(before) else 0 if IMPERSONAL.search(before) else -1
    return form, prefix, context


def _vote_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            counts.update((kind, *votes(text, kind, start, end)) for kind, start, end in candidates(text or ""))
    keys = list(counts)
    columns = {name: pa.array([k[i] for k in keys], pa.int32()) for i, name in enumerate(["kind", *LABELERS])}
    yield pa.record_batch(columns | {"times": pa.array([counts[k] for k in keys], pa.int64())})


def _features(patterns: np.ndarray) -> np.ndarray:
    """A constant, each labeler's yes and no, and whether the candidate is an unconfirmed number."""
    said = patterns[:, 1:]
    return np.column_stack([np.ones(len(patterns)), said == 1, said == 0, patterns[:, 0] == 4]).astype(float)


def fit_votes(patterns: np.ndarray, times: np.ndarray) -> dict:
    """Reliability of each labeler by expectation-maximisation, and the classifier's weights.

    ``patterns`` has the number of the kind and the votes; ``times`` how often each occurs.
    Strict matches count as personal; the votes on other numbers are weighed.
    """
    said = patterns[:, 1:]
    strict = patterns[:, 0] < 4
    personal = np.where(strict, 0.95, np.clip(0.5 + 0.2 * ((said == 1).sum(axis=1) - (said == 0).sum(axis=1)), 0.05, 0.95))
    for _ in range(100):
        log_odds = np.full(len(times), np.log((times @ personal + 1) / (times @ (1 - personal) + 1)))
        reliability = np.zeros((len(LABELERS), 3, 2))
        for labeler in range(len(LABELERS)):
            for vote in (-1, 0, 1):
                same = said[:, labeler] == vote
                for label, share in enumerate((1 - personal, personal)):
                    reliability[labeler, vote, label] = (times[same] @ share[same] + 1) / (times @ share + 3)
                log_odds[same] += np.log(reliability[labeler, vote, 1] / reliability[labeler, vote, 0])
        updated = np.where(strict, 0.95, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
        if np.allclose(updated, personal, atol=1e-6):
            break
        personal = updated
    inputs, weights = _features(patterns), np.zeros(2 + 2 * len(LABELERS))
    share = times / max(times.sum(), 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = inputs.T @ (inputs * (share * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (share * (personal - chance)) - 1e-3 * weights)
    return {"reliability": reliability, "weights": weights}


def fit_labelers(documents: DataFrame, text_column: str = "text") -> dict:
    """The votes of all documents, counted by Spark, and what follows from them."""
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    names = ["kind", *LABELERS]
    counted = texts.mapInArrow(_vote_counts, ", ".join(f"{n} int" for n in names) + ", times long").groupBy(*names).agg(F.sum("times")).orderBy(*names).collect()
    rows = np.array([tuple(row) for row in counted], np.int64).reshape(-1, len(names) + 1)
    return fit_votes(rows[:, :-1], rows[:, -1].astype(float))


def find_personal_data(documents: DataFrame, model: dict, text_column: str = "text") -> DataFrame:
    """The documents with ``found``: kind, start, end (exclusive, in characters) and score of every span.

    Strict matches are always there; a ``number`` only with a score of 0.5 or
    more.  Spans are in order of kind and start.  A null or empty text has
    none.  A column named ``found`` is replaced.
    """
    weights = model["weights"]

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = candidates(text or "")
            if spans:
                patterns = np.array([(kind, *votes(text, kind, start, end)) for kind, start, end in spans])
                scores = 1 / (1 + np.exp(-_features(patterns) @ weights))
                spans = [{"kind": KINDS[k], "start": a, "end": b, "score": float(s)} for (k, a, b), s in zip(spans, scores) if k < 4 or s >= 0.5]
            rows.append(spans)
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))

    found = F.arrow_udf(find, "array<struct<kind:string,start:int,end:int,score:double>>")(F.col(text_column).cast("string"))
    return documents.drop("found").select("*", found.alias("found"))
