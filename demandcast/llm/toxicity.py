"""Toxicity scores from a small convolutional text classifier.

Every word is the sum of hashed embeddings: one for the word and one for each of
its first 4, 5 and 6 bytes, so inflected and joined forms of a known word score
like the word.  Filters of one, two and three words slide over the text, each
keeps its strongest response, and a logistic layer weighs these.  The same is done
for every passage of about ``PASSAGE`` words: a word that clean texts hold now and
then counts for more where many passages hold it.  Both readings make the score.  It
sees nothing but the text.  A text is rejected when its score reaches the
threshold of its language, set so that few clean texts of that language go.

Every labelled text is used: about four fifths teach the model, the others set how its
readings make a score and the thresholds.  In each pass every task goes on from the same
model over its own texts, and Spark averages what the tasks changed, so only sums as large
as the model reach the driver, and a task holds a few texts at a time.

Null and empty texts hold no words: they get the score of a text without any
response, and are kept.  Repeated rows are scored each.  Without both labels in
the training rows every score is the share of toxic labels (0 without rows).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import words
from demandcast.llm.stored import stored
from demandcast.tables import read_table

BUCKETS = 1 << 17
PREFIXES = (4, 5, 6)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
PASSAGE = 50
PASSES = 4
BATCH = 64
RATE = 0.02
SEED = 7
#: Characters of the texts that a training task holds at once, and texts that it should at least learn from.
CHARACTERS = 4_000_000
TEXTS_PER_TASK = 4_000
#: What tasks tell about the labelled texts: ``n`` and eight values to be summed for each ``lang`` and ``at``.
VALUES = [f"v{i}" for i in range(SIZE)]
SUMS_SCHEMA = ", ".join(["lang string, at long, n double", *(f"{v} double" for v in VALUES)])
#: Steps of the two readings of a text within which texts are counted together.
FINE = (0.05, 0.02)
FALSE_ALARMS = 0.002
DEFAULT_THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """Parameters of the classifier; ``filters[i]`` is (width, SIZE, FILTERS)."""

    table: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    mix: tuple[float, float, float] = (1.0, 0.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Strongest response per text and filter, the padded word vectors, and all responses."""
        vectors, starts = self._padded(ids, bounds)
        best, responses = [], []
        for kernel in self.filters:
            width, n = len(kernel), len(vectors) - len(kernel) + 1
            out = vectors[:n] @ kernel[0]
            for j in range(1, width):
                out += vectors[j : n + j] @ kernel[j]
            responses.append(out)
            best.append(np.maximum.reduceat(out, starts, axis=0))
        return np.maximum(np.hstack(best), 0), vectors, responses

    def _padded(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors with as many zero rows after each text as the widest filter needs."""
        pad = max(WIDTHS)
        counts = np.diff(bounds)
        starts = bounds[:-1] + pad * np.arange(len(counts))
        vectors = np.zeros((len(ids) + pad * (len(counts) + 1), SIZE), np.float32)
        at = np.arange(len(ids)) + pad * np.repeat(np.arange(len(counts)), counts)
        rows = self.table[ids[:, 0]]
        for k in range(1, ids.shape[1]):
            rows += self.table[ids[:, k]]
        vectors[at] = rows
        return vectors, starts

    def readings(self, texts: list[bytes]) -> np.ndarray:
        """For each text its response as a whole, the share of its passages that look toxic, and 1."""
        ids, bounds = embedding_rows(texts)
        best, _, responses = self.pooled(ids, bounds)
        counts = np.diff(bounds)
        passages = np.maximum(np.round(counts / PASSAGE).astype(int), 1)
        text = np.repeat(np.arange(len(counts)), passages)
        number = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        starts = bounds[text] + max(WIDTHS) * text + number * counts[text] // passages[text]
        peaks = np.maximum(np.hstack([np.maximum.reduceat(r, starts, axis=0) for r in responses]), 0)
        share = np.bincount(text, sigmoid(peaks @ self.weights + self.bias)) / passages
        return np.stack([best @ self.weights + self.bias, share, np.ones(len(texts))], axis=1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for first, last in words.blocks(texts):
            out[first:last] = sigmoid(self.readings(texts[first:last]) @ self.mix)
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def embedding_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each word the table rows that make up its vector, and where each text's words begin."""
    found = words.split(texts)
    spans = [found.hashes(), *(found.hashes(n) + np.uint64(n) for n in PREFIXES)]
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in spans], axis=1), found.bounds


def sums(at: np.ndarray, n: np.ndarray | float, values: np.ndarray, lang: np.ndarray | str = "") -> pd.DataFrame:
    """Rows of ``SUMS_SCHEMA``; missing values are 0."""
    full = np.zeros((len(at), SIZE))
    full[:, : values.shape[1]] = values
    out = pd.DataFrame(full, columns=VALUES)
    out.insert(0, "lang", lang)
    out.insert(1, "at", np.asarray(at, np.int64))
    out.insert(2, "n", np.asarray(n, float))
    return out


def within(rows: pd.DataFrame, characters: int) -> Iterator[pd.DataFrame]:
    """All ``rows`` in order, in portions whose texts have at most ``characters``; a longer text stands alone."""
    first, held = 0, 0
    for i, size in enumerate(rows["text"].str.len().fillna(0)):
        if i > first and held + size > characters:
            yield rows.iloc[first:i]
            first, held = i, 0
        held += size
    if first < len(rows):
        yield rows.iloc[first:]


def calibrates(rows: pd.DataFrame) -> pd.Series:
    """The fifth of the labelled texts that the model does not learn from."""
    return rows["place"] >= 0.8


def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts that hold each row of the table, and at ``BUCKETS`` all texts: clean and toxic learnt ones, then the others."""
    counts = np.zeros((BUCKETS + 1, 4))
    for batch in batches:
        kinds = (batch["toxic"] + 2 * calibrates(batch)).to_numpy(int)
        counts[BUCKETS] += np.bincount(kinds, minlength=4)
        texts = words.utf8(batch["text"])
        for a, b in words.blocks(texts):
            ids, bounds = embedding_rows(texts[a:b])
            for kind, first, last in zip(kinds[a:b], bounds[:-1], bounds[1:], strict=True):
                counts[pd.unique(ids[first:last].ravel()), kind] += 1
    held = np.flatnonzero(counts.any(axis=1))
    yield sums(held, 1, counts[held])


def first_table(counts: np.ndarray, texts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Start embeddings: the first value is how much oftener toxic texts hold the word, shrunk if rare.

    ``counts`` has the clean and toxic texts that hold each row, ``texts`` how many there are.
    """
    table = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    n0, n1 = counts.T
    odds = np.log((n1 + 0.5) / (texts[1] + 1)) - np.log((n0 + 0.5) / (texts[0] + 1))
    table[:, 0] = np.clip(odds, -2, None) * (n1 + n0) / (n1 + n0 + 6) / len(PREFIXES)
    return table


class Training:
    """A model with the state of its optimiser (Adam), which tasks carry on and Spark averages."""

    def __init__(self, counts: np.ndarray, texts: np.ndarray) -> None:
        rng = np.random.default_rng(SEED)
        table = first_table(counts, texts, rng)
        filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for kernel in filters:
            kernel[:, 0, :] += 1 / len(kernel)
        self.model = ToxicityModel(table, filters, np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -2.0)
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts()]
        self.step = 0.0
        # Both labels count alike, however rare one is.
        self.balance = 0.5 * texts.sum() / texts

    def parts(self) -> list[np.ndarray]:
        return [*self.model.filters, self.model.weights]

    def state(self) -> np.ndarray:
        """All numbers but the table, as rows of ``SIZE``."""
        flat = np.concatenate([x.ravel() for x in [*self.parts(), *(m for pair in self.moments for m in pair)]] + [[self.model.bias, self.step]])
        return np.pad(flat.astype(float), (0, -len(flat) % SIZE)).reshape(-1, SIZE)

    def move(self, at: np.ndarray, change: np.ndarray) -> None:
        """Add ``change`` to the rows ``at`` of the table and, from ``BUCKETS`` on, of the state."""
        low = at < BUCKETS
        self.model.table[at[low]] += change[low].astype(np.float32)
        state = self.state()
        state[at[~low] - BUCKETS] += change[~low]
        flat, first = state.ravel(), 0
        for x in [*self.parts(), *(m for pair in self.moments for m in pair)]:
            x[...] = flat[first : first + x.size].reshape(x.shape)
            first += x.size
        self.model.bias, self.step = map(float, flat[first : first + 2])

    def learn(self, texts: list[bytes], labels: np.ndarray, rng: np.random.Generator) -> None:
        """One pass over some texts, on the logistic loss; words get gradients where a filter peaked."""
        model, ids, bounds = self.model, [], [0]
        for first, last in words.blocks(texts):
            rows, ends = embedding_rows(texts[first:last])
            ids.append(rows)
            bounds.extend(bounds[-1] + ends[1:])
        ids, bounds = np.concatenate(ids), np.array(bounds)
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // BATCH)):
            self.step += 1
            counts = bounds[chosen + 1] - bounds[chosen]
            own = np.concatenate(([0], np.cumsum(counts)))
            rows = ids[np.repeat(bounds[chosen] - own[:-1], counts) + np.arange(own[-1])]
            best, vectors, responses = model.pooled(rows, own)
            error = (sigmoid(best @ model.weights + model.bias) - labels[chosen]) * self.balance[labels[chosen]] / len(chosen)
            back = error[:, None] * model.weights * (best > 0)
            grads = [*_filter_gradients(model, rows, own, best, vectors, responses, back, RATE),
                     best.T @ error + 1e-4 * model.weights]
            model.bias -= RATE * float(error.sum())
            for p, g, (m, v) in zip(self.parts(), grads, self.moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)

    def changes(self, batches: Iterator[pd.DataFrame], seed: int, everything: bool) -> Iterator[pd.DataFrame]:
        """What one task changes in a pass over its texts, weighted by their number."""
        own, n, rng = deepcopy(self), 0, np.random.default_rng(seed)
        for batch in batches:
            for rows in within(batch if everything else batch[~calibrates(batch)], CHARACTERS):
                own.learn(words.utf8(rows["text"]), rows["toxic"].to_numpy(int), rng)
                n += len(rows)
        moved = np.flatnonzero((own.model.table != self.model.table).any(axis=1))
        yield sums(moved, n, n * (own.model.table[moved].astype(float) - self.model.table[moved]))
        if n:
            change = own.state() - self.state()
            yield sums(BUCKETS + np.arange(len(change)), n, n * change)


def _filter_gradients(model, rows, bounds, best, vectors, responses, back, rate) -> list[np.ndarray]:
    """Gradients of the filters; the embeddings below the peaks move at once."""
    pad, grads = max(WIDTHS), []
    starts = bounds[:-1] + pad * np.arange(len(best))
    text_of = np.repeat(np.arange(len(best) + 1), [*(np.diff(bounds) + pad), pad])
    word_of = np.full(len(vectors), -1)
    word_of[np.arange(len(rows)) + pad * np.repeat(np.arange(len(best)), np.diff(bounds))] = np.arange(len(rows))
    for i, (kernel, out) in enumerate(zip(model.filters, responses, strict=True)):
        grad = np.zeros_like(kernel)
        for f in range(FILTERS):
            column = i * FILTERS + f
            peaks = np.flatnonzero(out[:, f] == best[text_of[: len(out)].clip(max=len(best) - 1), column])
            texts, first = np.unique(text_of[peaks], return_index=True)
            at, own = peaks[first][texts < len(best)], texts[texts < len(best)]
            at = np.maximum(at, starts[own])
            for j in range(len(kernel)):
                grad[j, :, f] = back[own, column] @ vectors[at + j]
                moved = word_of[at + j] >= 0
                change = (-rate * back[own, column][moved, None] * kernel[j, :, f]).astype(np.float32)
                for k in range(rows.shape[1]):
                    np.add.at(model.table, rows[word_of[at + j][moved], k], change)
        grads.append(grad)
    return grads


def logistic_weights(x: np.ndarray, aim: np.ndarray, size: np.ndarray, start: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights near ``start`` of a logistic regression on rows that count ``size`` times, by Newton steps halved until they help."""
    def loss(w: np.ndarray) -> float:
        return (size * (np.logaddexp(0, x @ w) - aim * (x @ w))).sum() + ridge / 2 * ((w - start) ** 2).sum()

    fit = start
    for _ in range(50):
        p = sigmoid(x @ fit)
        curve = (x * (size * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(fit))
        step = np.linalg.solve(curve, x.T @ (size * (p - aim)) + ridge * (fit - start))
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-6:
            step /= 2
        fit = fit - step
    return fit


def count_readings(model: ToxicityModel, batches: Iterator[pd.DataFrame], everything: bool) -> Iterator[pd.DataFrame]:
    """The texts for calibration by language, label and nearly equal readings: their number and summed readings."""
    for batch in batches:
        rows = batch if everything else batch[calibrates(batch)]
        texts = words.utf8(rows["text"])
        for a, b in words.blocks(texts):
            x = model.readings(texts[a:b])[:, :2]
            near = np.rint(x / FINE).astype(np.int64)
            at = 2 * (near[:, 0] * 1000 + near[:, 1]) + rows["toxic"].to_numpy(int)[a:b]
            cells = sums(at, 1, x, rows["lang"].fillna("").to_numpy()[a:b])
            yield cells.groupby(["lang", "at"], as_index=False).sum()


def calibrate(model: ToxicityModel, cells: pd.DataFrame) -> None:
    """Fit how the readings make the score (Platt's method), then a threshold for each language.

    ``cells`` are the sums of ``count_readings`` over all texts kept for this.
    """
    n, toxic = cells["n"].to_numpy(), cells["at"].to_numpy() % 2 == 1
    n1, n0 = n[toxic].sum(), n[~toxic].sum()
    aim = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([cells["v0"] / n, cells["v1"] / n, np.ones(len(n))], axis=1)
    fit = logistic_weights(x, aim, n, np.array(model.mix))
    model.mix = (max(float(fit[0]), 0.0), max(float(fit[1]), 0.0), float(fit[2]))
    clean = pd.DataFrame({"lang": cells["lang"], "score": sigmoid(x @ model.mix), "n": n})[~toxic].sort_values("score")
    for lang, own in clean.groupby("lang"):
        so_far, texts = own["n"].cumsum().to_numpy(), own["n"].sum()
        level = own["score"].to_numpy()[np.searchsorted(so_far, np.ceil((texts - 1) * (1 - FALSE_ALARMS)), side="right")]
        share = texts / (texts + 50)
        model.thresholds[lang] = float(np.clip(share * level + (1 - share) * DEFAULT_THRESHOLD, 0.5, 0.9))


Step = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def learned(summed: Callable[[Step, int | None], pd.DataFrame]) -> ToxicityModel:
    """Train and calibrate; ``summed`` runs a step over all labelled texts and adds up what it tells.

    Its second argument is the number of texts, once that is known.
    """
    told = summed(count_texts, None)
    counts = np.zeros((BUCKETS + 1, 4))
    counts[told["at"]] = told[VALUES[:4]]
    # Without both labels on both sides, all texts teach and calibrate.
    everything = not counts[BUCKETS].all()
    known = counts[:, :2] + everything * counts[:, 2:]
    clean, toxic = known[BUCKETS]
    if not clean or not toxic:
        share = toxic / max(clean + toxic, 1)
        logit = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return ToxicityModel(np.zeros((BUCKETS, SIZE), np.float32), [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS],
                             np.zeros(len(WIDTHS) * FILTERS, np.float32), logit)
    texts = int(counts[BUCKETS].sum())
    training = Training(known[:BUCKETS], known[BUCKETS])
    for turn in range(PASSES):
        told = summed(lambda batches: training.changes(batches, SEED + turn, everything), texts)
        training.move(told["at"].to_numpy(), told[VALUES].to_numpy() / told[["n"]].to_numpy())
    model = training.model
    calibrate(model, summed(lambda batches: count_readings(model, batches, everything), texts))
    return model


def build(rows: pd.DataFrame) -> ToxicityModel:
    """The model of labelled rows (place, text, lang, toxic) in memory; ``place`` is an even draw from 0 to 1."""
    return learned(lambda step, _: pd.concat(list(step(iter([rows])))).groupby(["lang", "at"], as_index=False).sum())


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on every row of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    rows = stored(docs.select("doc_id", "text", "lang").join(known, "doc_id").select(place.alias("place"), "text", "lang", "toxic"), "labelled-texts")

    def summed(step: Step, texts: int | None) -> pd.DataFrame:
        # A task with few texts learns little before the tasks' changes are averaged.
        dealt = rows if texts is None else rows.coalesce(max(1, texts // TEXTS_PER_TASK))
        told = dealt.mapInPandas(step, SUMS_SCHEMA).groupBy("lang", "at")
        return told.agg(*(F.sum(c).alias(c) for c in ["n", *VALUES])).toArrow().to_pandas()

    return learned(summed)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (default: all) with ``toxicity`` (0 to 1) and ``rejected``.

    A column of ``docs`` with one of these two names is replaced.
    """
    names = [c for c in (keep or docs.columns) if c not in ("toxicity", "rejected")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    thresholds = model.thresholds

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(words.utf8(texts)))

    limit = F.lit(DEFAULT_THRESHOLD)
    for lang, level in sorted(thresholds.items()):
        limit = F.when(F.col("lang") == lang, level).otherwise(limit)
    return docs.select(*names, *({"lang"} - set(names)), toxicity("text").alias("toxicity")) \
        .withColumn("rejected", F.col("toxicity") >= limit).select(*names, "toxicity", "rejected")


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def trained(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of a data folder, from its labels outside the held-out third."""
    return fit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on those whose labels were held out."""
    scored = score(read_table(spark, data_dir, "documents"), trained(spark, data_dir), keep=["doc_id", "lang"])
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "rejected")
