"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

Each word enters with two inputs: how strongly the word itself speaks for toxicity, and how
strongly its most telling run of four bytes does, so variants of a known word count too. The
network reads overlapping windows in both directions, pools them by attention, and a
document scores as its worst window. That score is then calibrated on texts the network was
not trained on, so it is the share of such documents that are toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callframe.llm.tables import with_results
from callframe.llm.wordhash import TextGroup, text_groups, words_of

WINDOW, STRIDE, UNITS = 32, 16, 8
TABLE = 1 << 18
#: Labelled texts used for training, per class; which ones is fixed by a hash of their id.
TRAINING_TEXTS = 3_000
#: Labelled texts of more bytes are not trained on, which bounds what training holds in memory.
TRAINING_BYTES = 1 << 15
#: Parts of the labelled texts; the inputs of each are counted on the others.
FOLDS = 4
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[9, 10, 11, 12, 13, 32]] = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _byte_runs(data: np.ndarray) -> np.ndarray:
    """Table slot of the four bytes from each position, cut at the end of the word."""
    folded = np.append(_FOLD[data], np.zeros(3, np.uint32))
    n = len(data)
    run, inside = folded[:n].copy(), folded[:n] > 0
    for k in (1, 2, 3):
        inside = inside & (folded[k : n + k] > 0)
        run |= np.where(inside, folded[k : n + k], np.uint32(0)) << np.uint32(8 * k)
    run = (run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (run ^ (run >> np.uint32(13))) % np.uint32(TABLE)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers and mask (step x window) and the text of each window; one at least per text."""
    counts = np.diff(bounds)
    per_text = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    places = nth * STRIDE + np.arange(WINDOW)[:, None]
    mask = places < counts[text]
    return np.where(mask, places + bounds[text], 0), mask, text


@dataclass
class Evidence:
    """How much each word and each run of four bytes speaks for toxicity."""

    words: np.ndarray
    runs: np.ndarray

    def inputs(self, group: TextGroup) -> tuple[np.ndarray, np.ndarray]:
        """Two inputs per word, and each text's word bounds."""
        words = words_of(group)
        if not len(words.starts):
            return np.zeros((1, 2), np.float32), words.bounds
        of_runs = np.maximum.reduceat(self.runs[_byte_runs(group.data)], words.starts)
        return np.stack([self.words[words.hashes % np.uint64(TABLE)], of_runs], 1), words.bounds


def _count_items(groups: list[tuple[TextGroup, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Texts with each word and each run, by class, and the texts of each class."""
    found = np.zeros((2, 2, TABLE))
    texts = np.zeros(2)
    for group, toxic in groups:
        words = words_of(group)
        texts += np.bincount(toxic, minlength=2)
        of_byte = np.repeat(np.arange(group.rows), np.diff(group.offsets))
        for kind, (slots, text) in enumerate(
            [((words.hashes % np.uint64(TABLE)).astype(np.int64), words.text_of_word()),
             (_byte_runs(group.data).astype(np.int64), of_byte)]
        ):
            pairs = np.unique(text * TABLE + slots)
            label = toxic[pairs // TABLE]
            for value in (0, 1):
                found[kind, value] += np.bincount(pairs[label == value] % TABLE, minlength=TABLE)
    return found, texts


def weigh_evidence(found: np.ndarray, texts: np.ndarray) -> Evidence:
    """Log ratio of the document frequencies in toxic and other texts.

    Only evidence for toxicity counts, and only where it is too strong to be chance, given
    how many items were looked at. So a few labelled texts give few items, not wrong ones.
    """
    clean, toxic = found[:, 0], found[:, 1]
    seen = clean + toxic
    share = (texts[1] + 0.5) / (texts.sum() + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nan_to_num(toxic * np.log(toxic / (seen * share))) + np.nan_to_num(
            clean * np.log(clean / (seen * (1 - share)))
        )
    tried = np.log(np.maximum((seen > 1).sum(1, keepdims=True), 1))
    ratio = np.log((toxic + 0.5) / (texts[1] + 1) * (texts[0] + 1) / (clean + 0.5))
    out = (0.5 * np.maximum(ratio, 0) * _sigmoid(2 * (surprise - tried))).astype(np.float32)
    out[1, 0] = 0  # positions between words
    return Evidence(out[0], out[1])


class Network:
    """Gated recurrent units in both directions, attention pooling and one output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {}
        for way in "fb":
            self.p |= {f"x{way}": small(3 * UNITS, 2), f"h{way}": small(3 * UNITS, UNITS),
                       f"c{way}": np.zeros((3 * UNITS, 1), np.float32)}
        self.p |= {"attend": small(2 * UNITS), "out": small(2 * UNITS), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States (step, unit, window) of one direction; ``keep`` gets what training needs."""
        wx, wh, c, u = self.p["x" + way], self.p["h" + way], self.p["c" + way], UNITS
        h = np.zeros((u, x.shape[2]), np.float32)
        states = np.empty((len(x), *h.shape), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            i, r = wx @ x[t] + c, wh @ h
            gates = _sigmoid(i[: 2 * u] + r[: 2 * u])
            new = np.tanh(i[2 * u :] + gates[:u] * r[2 * u :])
            after = new + gates[u:] * (h - new)
            if not mask[t].all():
                after = np.where(mask[t], after, h)
            if keep is not None:
                keep.append((t, h, gates, new, r[2 * u :]))
            h = states[t] = after
        return states

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probability per window for inputs (step, 2, window)."""
        steps = {w: [] if keep is not None else None for w in "fb"}
        states = np.concatenate([self._read(x, mask, w, steps[w]) for w in "fb"], 1)
        logits = np.where(mask, np.einsum("u,tuw->tw", self.p["attend"], states), np.float32(-30))
        weights = np.exp(logits - logits.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tw,tuw->uw", weights, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weights": weights, "pooled": pooled}
        return _sigmoid(self.p["out"] @ pooled + self.p["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        k: dict = {}
        error = (self.forward(x, mask, k) - y) / len(y)
        g = {"out": k["pooled"] @ error, "bias": error.sum(keepdims=True)}
        d_pooled = self.p["out"][:, None] * error
        share = np.einsum("uw,tuw->tw", d_pooled, k["states"])
        d_logit = np.where(mask, k["weights"] * (share - (k["weights"] * share).sum(0)), 0)
        g["attend"] = np.einsum("tw,tuw->u", d_logit, k["states"])
        d_states = k["weights"][:, None] * d_pooled + d_logit[:, None] * self.p["attend"][:, None]
        u = UNITS
        for way, part in (("f", slice(0, u)), ("b", slice(u, 2 * u))):
            wh = self.p["h" + way]
            gx, gh, gc = np.zeros_like(self.p["x" + way]), np.zeros_like(wh), np.zeros_like(self.p["c" + way])
            carry = np.zeros((u, x.shape[2]), np.float32)
            for t, h, gates, new, r_new in reversed(k["steps"][way]):
                d = carry + d_states[t, part]
                live = np.where(mask[t], d, 0)
                d_new = live * (1 - gates[u:]) * (1 - new**2)
                d_gates = np.concatenate([d_new * r_new, live * (h - new)]) * gates * (1 - gates)
                into = np.concatenate([d_gates, d_new * gates[:u]])
                from_x = np.concatenate([d_gates, d_new])
                gx += from_x @ x[t].T
                gc += from_x.sum(1, keepdims=True)
                gh += into @ h.T
                carry = wh.T @ into + live * gates[u:] + np.where(mask[t], 0, d)
            g |= {"x" + way: gx, "h" + way: gh, "c" + way: gc}
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 256) -> None:
        """Adam on balanced random batches."""
        rng = np.random.default_rng(11)
        sides = [np.flatnonzero(y == v) for v in (0, 1)]
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(s, batch // 2) for s in sides if len(s)])
            for k, g in self.gradients(x[:, :, pick], mask[:, pick], y[pick]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                rate = 0.02 * (1 - step / (steps + 1))
                self.p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def _worst_windows(network: Network, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log odds of each text's highest window."""
    places, mask, text = _windows(bounds)
    chances = np.empty(len(text))
    for at in range(0, len(text), 4096):
        part = slice(at, at + 4096)
        x = np.ascontiguousarray(values[places[:, part]].transpose(0, 2, 1))
        chances[part] = network.forward(x * mask[:, None, part], mask[:, part])
    worst = np.maximum.reduceat(chances, np.flatnonzero(np.diff(text, prepend=-1))).clip(1e-6, 1 - 1e-6)
    return np.log(worst / (1 - worst))


def fit_calibration(odds: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log odds into the share of toxic texts, by Newton steps.

    A weak pull towards a slope of 1 and the plain share keeps few labels from extremes.
    """
    share = np.clip((weights * toxic).sum() / max(weights.sum(), 1e-9), 0.01, 0.99)
    start = at = np.array([1.0, np.log(share / (1 - share))])
    x = np.stack([odds, np.ones(len(odds))], 1)
    for _ in range(50):
        chance = _sigmoid(x @ at)
        slope = x.T @ (weights * (chance - toxic)) + 0.1 * (at - start)
        bend = (x * (weights * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at = at - step / max(1.0, np.abs(step).max())
    return max(float(at[0]), 0.01), float(at[1])


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated score of each text's highest window."""
        out = np.zeros(len(texts), np.float64)
        for group in text_groups(texts):
            odds = _worst_windows(self.network, *self.evidence.inputs(group))
            out[group.first : group.first + group.rows] = _sigmoid(self.slope * odds + self.shift)
        return out


def train_model(texts: pa.Array, toxic: np.ndarray, shares: tuple[float, float] | None = None) -> ToxicityModel:
    """Train on labelled texts. Each text is represented by its most telling window.

    The inputs of each fold are counted on the other folds, so the network meets them as it
    will meet new texts. Two networks, trained on half of the folds each, score the other half
    for the calibration; the network that stays is trained on all. ``shares`` are the numbers
    of clean and toxic texts to expect, where ``texts`` holds them in another proportion.
    """
    toxic = np.asarray(toxic, np.int64)
    fold = np.random.default_rng(3).permutation(len(toxic)) % FOLDS
    grouped = [
        [(g, toxic[fold == k][g.first : g.first + g.rows]) for g in text_groups(texts.filter(pa.array(fold == k)))]
        for k in range(FOLDS)
    ]
    counted = [_count_items(groups) for groups in grouped]
    found, seen = sum(c[0] for c in counted), sum(c[1] for c in counted)
    model = ToxicityModel(weigh_evidence(found, seen), Network())
    inputs, windows = [[], []], [[], []]
    for k, groups in enumerate(grouped):
        evidence = weigh_evidence(found - counted[k][0], seen - counted[k][1])
        for group, label in groups:
            values, bounds = evidence.inputs(group)
            places, mask, text = _windows(bounds)
            x = values[places].transpose(0, 2, 1) * mask[:, None]
            telling = np.sort(x.sum(1), 0)[-3:].sum(0)
            order = np.lexsort((-telling, text))
            best = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
            inputs[k % 2].append((values, bounds, label))
            windows[k % 2].append((x[:, :, best], mask[:, best], label))
    if not all(windows) or not seen.all():
        return model
    joined = lambda parts: [np.concatenate([p[i] for p in parts], -1).astype(t) for i, t in enumerate(("f4", bool, "f4"))]
    odds, labels = [], []
    for mine, other in ((0, 1), (1, 0)):
        judge = Network()
        judge.train(*joined(windows[other]))
        odds += [_worst_windows(judge, values, bounds) for values, bounds, _ in inputs[mine]]
        labels += [label for *_, label in inputs[mine]]
    labels = np.concatenate(labels)
    weights = (np.asarray(shares or seen) / seen)[labels]
    model.slope, model.shift = fit_calibration(np.concatenate(odds), labels, weights * len(labels) / weights.sum())
    model.network.train(*joined(windows[0] + windows[1]))
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS, longest: int = TRAINING_BYTES
) -> ToxicityModel:
    """Fit from ``labels`` (``doc_id``, ``toxic``) on at most ``texts`` documents of each class.

    Documents of more than ``longest`` bytes are scored like all others, but not trained on.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    by_hash = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for v in (0, 1)]
    chosen = by_hash[0].unionByName(by_hash[1])  # bounded, so it may be broadcast
    short = docs.select("doc_id", F.col(text).alias("text")).where(F.octet_length(F.coalesce("text", F.lit(""))) <= longest)
    rows = short.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text", "toxic").toArrow()
    return train_model(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), (counts.get(0, 0), counts.get(1, 0)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    All overlapping windows of the whole text are read. Null, empty and blank texts get the
    score of an empty window. Input columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(texts))

    scored = with_results(docs, score=score(F.col(text)))
    return with_results(scored, predicted=(F.col("score") >= threshold).cast("int"))
