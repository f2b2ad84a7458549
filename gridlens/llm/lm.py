"""Log-likelihood of documents under a small gated recurrent language model.

The model predicts a word in two steps, its class and then the word in that
class.  Frequent words have a softmax over their class; the others share
classes by their ending, and within those their counts in the whole corpus
decide.  The state is carried from window to window, so a document of any
length is scored as one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import BETWEEN_SPACES, hash_words, slices, text_bytes, word_spans
from gridlens.llm.tables import saved

WORD_CLASSES, WORDS_IN_CLASS, ENDINGS, HIDDEN = 32, 32, 32, 16
FREQUENT = WORD_CLASSES * WORDS_IN_CLASS
CLASSES = WORD_CLASSES + ENDINGS + 1  # the last is the end of a document
END = FREQUENT + ENDINGS  # as an input, it also begins a document

#: Words whose counts every task knows; the rest are looked up by a join.
COMMON_WORDS = 1 << 19
SMOOTHING = 0.1
WINDOW = 32

#: Every training document takes part in one of so many rounds; after each, the weights that the tasks reached are averaged.
ROUNDS = 3


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word, and the first word of each text."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets, BETWEEN_SPACES)
    endings = (data[ends - 1].astype(np.int64) * 31 + data[np.maximum(ends - 2, starts)]) * 40503 // 64 % ENDINGS
    return hash_words(data, starts, ends).view(np.int64), endings, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, summed over as many slices as fit a fixed number of words."""
    held: list[tuple[np.ndarray, ...]] = []

    def summed() -> tuple[np.ndarray, ...]:
        words, where, back = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
        return words, np.concatenate([h[1] for h in held])[where], np.bincount(back, np.concatenate([h[2] for h in held])).astype(np.int64)

    def rows(words: np.ndarray, endings: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(words), "ending": pa.array(endings.astype(np.int32)), "times": pa.array(times)})

    for batch in slices(batches):
        words, endings, first = _words(batch["text"])
        held.append((words, endings, np.ones(len(words), np.int64)))
        if sum(len(h[0]) for h in held) > 3_000_000:
            held = [summed()]
            if len(held[0][0]) > 1_500_000:
                yield rows(*held.pop())
    if held:
        yield rows(*summed())


class Recurrent:
    """A gated recurrent unit with a class-factored output, in NumPy."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 7):
        random = np.random.default_rng(seed)
        self.weights = weights or {
            "inputs": random.normal(0, 0.1, (END + 1, 3 * HIDDEN)).astype(np.float32),
            "state": random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
            "classes": np.zeros((HIDDEN + 1, CLASSES), np.float32),
            "words": np.zeros((WORD_CLASSES, HIDDEN + 1, WORDS_IN_CLASS), np.float32),
        }

    def steps(self, inputs: np.ndarray, state: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The state after each of the next words, and after the last.

        ``inputs`` has one row per step and one column per sequence, and so have
        states, which makes every operation run along the sequences.  ``keep``
        receives what training needs.
        """
        gates, recurrent = self.weights["inputs"].T.copy(), self.weights["state"].T.copy()
        gates[: 2 * HIDDEN] *= 0.5  # half the input of tanh gives the logistic curve
        recurrent[: 2 * HIDDEN] *= 0.5
        gates = gates[:, inputs]
        states = np.empty((len(inputs), *state.shape), gates.dtype)
        if keep is not None:
            keep |= {"before": np.empty_like(states), "own": np.empty_like(states), "opened": np.empty((len(inputs), 2 * HIDDEN, state.shape[1]), gates.dtype), "fresh": np.empty_like(states)}
        for step in range(len(inputs)):
            given, own = gates[:, step], recurrent @ state
            opened = np.tanh(given[: 2 * HIDDEN] + own[: 2 * HIDDEN])
            opened *= 0.5
            opened += 0.5
            held, own = opened[:HIDDEN], own[2 * HIDDEN :]
            fresh = opened[HIDDEN:] * own
            fresh += given[2 * HIDDEN :]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep["before"][step], keep["own"][step], keep["opened"][step], keep["fresh"][step] = state, own, opened, fresh
            state = state - fresh
            state *= held
            state += fresh
            states[step] = state
        return states, state

    def log_chances(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural log of the chance of each target's class, and for frequent words of the word in it.

        ``gradient`` receives the slopes of the summed loss, under ``states`` those of the states.
        """
        classes = np.where(targets < FREQUENT, targets % WORD_CLASSES, targets - FREQUENT + WORD_CLASSES).astype(np.int16)
        order = np.argsort(classes, kind="stable")  # sorted once, each class is a slice
        classes, words = classes[order], targets[order] // WORD_CLASSES
        inputs = np.ones((len(states), HIDDEN + 1), states.dtype)
        inputs[:, :HIDDEN] = states[order]
        slopes = np.empty_like(inputs) if gradient is not None else None
        weights = self.weights["classes"]
        # States lie between -1 and 1, so small weights can't make a score too large for exp.
        steady = all(np.abs(self.weights[name]).sum(axis=-2).max() < 80 for name in ("classes", "words"))

        def softmax(given: np.ndarray, weights: np.ndarray, chosen: np.ndarray, slope: np.ndarray | None) -> np.ndarray:
            """Log chances of the chosen columns; ``slope`` gains the slopes of the inputs, and the weights' own are returned too."""
            scores = given @ weights
            if not steady:
                scores -= scores.max(axis=1, keepdims=True)
            places = np.arange(len(chosen)) * scores.shape[1] + chosen
            found = scores.ravel()[places]
            np.exp(scores, out=scores)
            total = scores @ np.ones(scores.shape[1], scores.dtype)
            found -= np.log(total)
            if slope is None:
                return found, None
            scores *= (1 / total)[:, None]
            scores.ravel()[places] -= 1
            slope += scores @ weights.T
            return found, given.T @ scores

        if gradient is not None:
            slopes[:] = 0
            gradient["words"] = np.zeros_like(self.weights["words"])
            gradient["classes"] = np.zeros_like(weights)
        chances = np.empty(len(states), states.dtype)
        for begin in range(0, len(states), 2048):  # so that scores stay in the processor's cache
            part = slice(begin, begin + 2048)
            chances[part], slope = softmax(inputs[part], weights, classes[part], None if slopes is None else slopes[part])
            if gradient is not None:
                gradient["classes"] += slope
        bounds = np.searchsorted(classes, np.arange(WORD_CLASSES + 1))
        for label in range(WORD_CLASSES):
            part = slice(bounds[label], bounds[label + 1])
            if part.start < part.stop:
                found, slope = softmax(inputs[part], self.weights["words"][label], words[part], None if slopes is None else slopes[part])
                chances[part] += found
                if gradient is not None:
                    gradient["words"][label] = slope
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if gradient is not None:
            gradient["states"] = slopes[back, :HIDDEN]
        return chances[back]

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Slopes of the mean loss of one window by backpropagation that stops at its start; also the state after it and the loss."""
        kept: dict[str, np.ndarray] = {}
        states, after = self.steps(inputs, state, kept)
        slopes: dict[str, np.ndarray] = {}
        loss = -float(self.log_chances(states.transpose(0, 2, 1).reshape(-1, HIDDEN), targets.reshape(-1), slopes).mean())
        by_state = slopes.pop("states").reshape(*inputs.shape, HIDDEN).transpose(0, 2, 1)
        before, fresh, held, reset = kept["before"], kept["fresh"], kept["opened"][:, :HIDDEN], kept["opened"][:, HIDDEN:]
        to_fresh = (1 - held) * (1 - fresh * fresh)
        to_held = (before - fresh) * held * (1 - held)
        to_reset = kept["own"] * reset * (1 - reset)
        given = np.empty((len(inputs), 3 * HIDDEN, inputs.shape[1]), states.dtype)
        slopes["state"] = np.zeros_like(self.weights["state"])
        carried = np.zeros_like(state)
        for step in range(len(inputs) - 1, -1, -1):
            carried += by_state[step]
            own = given[step]
            np.multiply(carried, to_held[step], out=own[:HIDDEN])
            np.multiply(carried, to_fresh[step], out=own[2 * HIDDEN :])
            np.multiply(own[2 * HIDDEN :], to_reset[step], out=own[HIDDEN : 2 * HIDDEN])
            through = own.copy()
            through[2 * HIDDEN :] *= reset[step]
            slopes["state"] += before[step] @ through.T
            carried *= held[step]
            carried += self.weights["state"] @ through
        slopes["inputs"] = np.zeros_like(self.weights["inputs"])
        order = np.argsort(inputs.astype(np.int16), axis=None, kind="stable")
        used, first = np.unique(inputs.reshape(-1)[order], return_index=True)
        slopes["inputs"][used] = np.add.reduceat(given.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order], first)
        return {name: slope / targets.size for name, slope in slopes.items()}, after, loss

    def train(self, tokens: np.ndarray, streams: int = 64, steps: int = 320, rate: float = 0.01) -> None:
        """About ``steps`` Adam steps in whole passes over the tokens, read as ``streams`` parallel sequences whose state is carried on; the last one is filled up from the start."""
        if len(tokens) < 2:
            return
        length = -(-(len(tokens) - 1) // streams)
        before = np.resize(tokens[:-1], (streams, length)).T
        after = np.resize(tokens[1:], (streams, length)).T
        means = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        windows = -(-length // WINDOW)
        passes = -(-steps // windows)
        turn, turns = 0, passes * windows
        for _ in range(passes):
            state = np.zeros((HIDDEN, streams), np.float32)
            for at in range(0, length, WINDOW):
                turn += 1
                slopes, state, _ = self.gradients(before[at : at + WINDOW], after[at : at + WINDOW], state)
                pace = rate * (1 - turn / (turns + 1)) * (1 - 0.99**turn) ** 0.5 / (1 - 0.9**turn)
                for name, slope in slopes.items():
                    first, second = means[name]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    self.weights[name] -= pace * first / (np.sqrt(second) + 1e-8)


def _lookup(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word belongs in a sorted list, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return place, known[place] == words


def _token_ids(words: np.ndarray, endings: np.ndarray, vocabulary: dict, counted: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's token and, if asked for, its count in the corpus; -1 where a task doesn't know the count."""
    place, frequent = _lookup(words, vocabulary["frequent"])
    tokens, times = FREQUENT + endings, None
    tokens[frequent] = vocabulary["token"][place[frequent]]
    if counted:  # most words are frequent, and few are looked up in the long list
        times = np.full(len(words), -1)
        times[frequent] = vocabulary["frequent_times"][place[frequent]]
        rest = np.flatnonzero(~frequent)
        place, found = _lookup(words[rest], vocabulary["words"])
        times[rest[found]] = vocabulary["times"][place[found]]
    return tokens, times


def _training_tokens(texts: pa.Array, vocabulary: dict) -> np.ndarray:
    """The tokens of all texts in a row, each ended by END."""
    words, endings, first = _words(texts)
    return np.insert(_token_ids(words, endings, vocabulary, counted=False)[0], first[1:], END)


def _train_sample(vocabulary):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = list(batches), []
        for batch in slices(iter(pa.Table.from_batches(held).sort_by("key").to_batches())) if held else ():
            parts.append(_training_tokens(batch["text"], vocabulary.value))
        model = Recurrent()
        model.train(np.concatenate([[END], *parts]).astype(np.int64))
        yield pa.record_batch({"name": list(model.weights), "values": pa.array([w.astype("<f4").tobytes() for w in model.weights.values()], pa.binary())})

    return train


def _train_part(vocabulary, weights: dict[str, np.ndarray], group_bytes: int = 1 << 23):
    """One pass from common weights over all documents of a task; returns each row of the weights and how many tokens shaped it."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Recurrent({name: w.copy() for name, w in weights.items()}), np.zeros(END + 1, np.int64)
        for batch in slices(batches, size=group_bytes):
            tokens = np.concatenate([[END], _training_tokens(batch["text"], vocabulary.value)]).astype(np.int64)
            model.train(tokens, streams=int(np.clip(len(tokens) // (64 * WINDOW), 8, 256)), steps=1, rate=0.005)
            seen += np.bincount(tokens, minlength=END + 1)
        in_class = seen[:FREQUENT].reshape(WORDS_IN_CLASS, WORD_CLASSES).sum(axis=0)
        times = np.concatenate([{"inputs": seen, "words": in_class}.get(name, np.full(len(w), seen.sum())) for name, w in weights.items()])
        rows = pa.array([row.tobytes() for w in model.weights.values() for row in w], pa.binary())
        yield pa.record_batch({"place": pa.array(np.arange(len(times), dtype=np.int32)), "times": pa.array(times), "values": rows}).filter(pa.array(times > 0))

    return train


def _average(table: pa.Table) -> pa.Table:
    """One row of the weights, averaged over the tasks by the tokens that shaped it."""
    rows = np.stack([np.frombuffer(v, np.float32) for v in table["values"].to_pylist()])
    return pa.table({"place": table["place"][:1], "values": pa.array([np.average(rows, axis=0, weights=table["times"].to_numpy()).astype(np.float32).tobytes()], pa.binary())})


def _train_all(learned: DataFrame, vocabulary, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The weights after every document has been learned from once, each task working on its own part."""
    turn = F.pmod(F.xxhash64("id", "text"), F.lit(ROUNDS))
    for number in range(ROUNDS):
        parts = learned.where(turn == number).select("text").mapInArrow(_train_part(vocabulary, weights), "place int, times long, values binary")
        averaged = {row.place: row["values"] for row in parts.groupBy("place").applyInArrow(_average, "place int, values binary").collect()}
        weights, first = {name: w.copy() for name, w in weights.items()}, 0
        for w in weights.values():
            for row in range(len(w)):
                if first + row in averaged:
                    w[row] = np.frombuffer(averaged[first + row], np.float32).reshape(w[row].shape)
            first += len(w)
    return weights


def _rare_words(shared):
    """The words of each document whose counts the tasks don't know, and how often they occur there."""

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, endings, first = _words(batch["text"])
            rows = np.repeat(np.arange(batch.num_rows), np.diff(first))
            rare = np.flatnonzero(_token_ids(words, endings, shared.value)[1] < 0)
            order = rare[np.lexsort((words[rare], rows[rare]))]
            new = np.flatnonzero(np.diff(words[order], prepend=0) | np.diff(rows[order], prepend=-1))
            yield pa.record_batch({"id": batch["id"].take(pa.array(rows[order[new]])), "word": pa.array(words[order[new]]), "here": pa.array(np.diff(np.append(new, len(order))))})

    return rare_words


def _score(shared, weights: dict[str, np.ndarray] | None, group_bytes: int = 1 << 23):
    """What each document's score is without the counts of its rare words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value, Recurrent(weights)
        for batch in slices(batches, size=group_bytes):
            words, endings, first = _words(batch["text"])
            tokens, times = _token_ids(words, endings, vocabulary)
            size = np.diff(first)
            rows = np.repeat(np.arange(len(size)), size)
            log_times = np.where(times >= 0, np.log10(np.maximum(times, 0) + SMOOTHING), 0)
            in_ending = np.where(tokens >= FREQUENT, log_times - vocabulary["ending_total"][endings], 0)
            chances = _sequence_chances(model, np.insert(tokens, first[1:], END), first + np.arange(len(first))) / np.log(10)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_tokens": pa.array(size + 1),
                    "n_known": pa.array(np.bincount(rows[times > 0], minlength=len(size)) + int(vocabulary["ends"] > 0)),
                    "log_times": pa.array(np.bincount(rows, log_times, len(size)) + np.log10(vocabulary["ends"] + SMOOTHING)),
                    "score": pa.array(chances + np.bincount(rows, in_ending, len(size))),
                }
            )

    return score


def _sequence_chances(model: Recurrent, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Summed log chances of whole documents, taken together by falling length, window by window."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begins, size = first[:-1][order], size[order]
    totals = np.zeros(len(size))
    state = np.zeros((HIDDEN, len(size)), np.float32)
    at = 0
    while at < size[0]:
        running = int(np.searchsorted(-size, -at, "left"))  # documents longer than at
        steps = min(max(WINDOW * 256 // running, 1), WINDOW, int(size[0]) - at)  # as many words at once as stay in the processor's cache
        places = begins[:running] + np.arange(at, at + steps)[:, None]
        inside = np.arange(at, at + steps)[:, None] < size[:running]
        targets = tokens[np.where(inside, places, 0)]
        before = np.where(inside & (np.arange(at, at + steps)[:, None] > 0), tokens[np.where(inside, places - 1, 0)], END)
        states, state = model.steps(before, state[:, :running])
        totals[:running] += np.bincount(np.nonzero(inside)[1], model.log_chances(states.transpose(0, 2, 1)[inside], targets[inside]), running)
        at += steps
    result = np.empty(len(size))
    result[order] = totals
    return result


def score_documents(documents: DataFrame, training: DataFrame, sample: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 likelihood of every document under the model and under smoothed word counts.

    Words are what white space separates, with A-Z in lower case; a document
    is its words and one end token.  Counts come from all of ``training``, and
    so do the weights of the recurrent part: they start from a fit on
    ``sample`` of its documents, chosen by a hash of the id; then every task
    learns from all of its documents, and the tasks' weights are averaged.

    Returns per id ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (by counts) and ``score``.  A null text
    is empty; rows that share an id, null too, count as parts of one document.
    """
    context = documents.sparkSession.sparkContext
    rows, learned = (f.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")) for f in (documents, training))
    counts = saved(learned.select("text").mapInArrow(_count_words, "word long, ending int, times long").groupBy("word", "ending").agg(F.sum("times").alias("times")))
    ends = learned.count()

    often = counts.groupBy("times").count().orderBy(F.desc("times")).toLocalIterator()
    words_so_far, least = 0, None
    for row in often:  # the smallest count that still leaves few enough words
        words_so_far += row["count"]
        if words_so_far > COMMON_WORDS:
            break
        least = row["times"]
    common = counts.where(F.col("times") >= (least or 1 << 62)).toArrow().sort_by([("times", "descending"), ("word", "ascending")])
    words, times = common["word"].to_numpy(), common["times"].to_numpy()
    top, order = np.argsort(words[:FREQUENT]), np.argsort(words)
    totals = np.zeros((2, ENDINGS))
    for row in counts.groupBy("ending").agg(F.sum("times"), F.count("*")).collect():
        totals[:, row[0]] = row[1:]
    train_tokens, distinct = int(totals[0].sum()) + ends, int(totals[1].sum()) + (ends > 0)
    np.subtract.at(totals[0], common["ending"].to_numpy()[:FREQUENT], times[:FREQUENT])
    np.subtract.at(totals[1], common["ending"].to_numpy()[:FREQUENT], 1)
    vocabulary = {
        "frequent": words[top], "token": top, "frequent_times": times[top], "words": words[order], "times": times[order],
        "ending_total": np.log10(totals[0] + SMOOTHING * (totals[1] + 1)), "ends": ends,
    }
    shared = context.broadcast(vocabulary)

    chosen = learned.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)
    few = learned.join(F.broadcast(chosen.distinct()), "id", "left_semi").limit(2 * sample).withColumn("key", F.xxhash64("id", "text"))
    fitted = few.coalesce(1).mapInArrow(_train_sample(shared), "name string, values binary").collect()
    shapes = {name: w.shape for name, w in Recurrent().weights.items()}
    weights = {row.name: np.frombuffer(row["values"], "<f4").reshape(shapes[row.name]) for row in fitted} or None
    if weights and ends:
        weights = _train_all(learned, shared, weights)

    kind = rows.schema["id"].dataType.simpleString()
    rare = rows.mapInArrow(_rare_words(shared), f"id {kind}, word long, here long").join(counts.where(F.col("times") < (least or 1 << 62)), "word", "left")
    log_times = F.col("here") * F.log10(F.coalesce("times", F.lit(0)) + F.lit(SMOOTHING))
    looked_up = rare.select("id", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("times") > 0, F.col("here")).otherwise(0).alias("n_known"), log_times.alias("log_times"), log_times.alias("score"))
    scored = rows.mapInArrow(_score(shared, weights), f"id {kind}, n_tokens long, n_known long, log_times double, score double")
    summed = scored.unionByName(looked_up).groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_times", "score")))
    divisor = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    return summed.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("log_times") - F.col("n_tokens") * divisor).alias("base_score"), "score"
    )
