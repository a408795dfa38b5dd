"""Personal data in texts: exact patterns and a learned character tagger.

The tagger is a bidirectional LSTM over characters with a linear-chain CRF on
top, trained in numpy from labelled spans and sent to the tasks as a few small
arrays.  Texts are read in overlapping windows.  Each character keeps the tag
scores of the window in which it lies farthest from an edge, and one Viterbi pass
over the joined scores decodes the whole stretch.  All kinds hold a digit or an
``@``, so windows with neither cannot hold a span and need no tagging.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import text_blocks, write_and_read
from timeclock.sources.storage import new_run_dir

KINDS = ["email", "ip", "card", "phone"]
#: Tag 0 is no personal data; a kind has one tag for its first character and one for the others.
N_TAGS = 1 + 2 * len(KINDS)

WINDOW, STRIDE = 96, 48
HIDDEN, EMBEDDED = 24, 12
#: Labelled windows used for training, at most; and passes over them.
TRAIN_ROWS, EPOCHS = 1000, 8

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where its run of digits does: later starts could only fail likewise.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of what the patterns find, leftmost first and without overlap in a kind."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        local, domain = text[done:at], DOMAIN.match(text, at + 1)
        start = done + len(local.rstrip(LOCAL_PART))
        done = at + 1
        if start < at and domain:
            found.append((0, start, domain.end()))
            done = domain.end()
        at = text.find("@", done)
    if not ANCHOR.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split("."))]
    for kind, pattern, least, most, valid in ((2, CARD, 13, 19, luhn), (3, PHONE, 9, 15, bool)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and valid(digits):
                found.append((kind, *m.span()))
    return found


def characters(text: str) -> np.ndarray:
    """Character classes: ASCII as it is, all other characters as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.minimum(codes, 128).astype(np.int16)


def tags(length: int, spans: Iterable[Span]) -> np.ndarray:
    out = np.zeros(length, np.int8)
    for kind, start, end in spans:
        out[start:end] = 2 + 2 * kind
        out[start] = 1 + 2 * kind
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """The tagger's weights, with training and scoring over batches of equal-length windows."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.w = {"embed": weights(129, EMBEDDED) * 3, "out": weights(2 * HIDDEN, N_TAGS), "bias": np.zeros(N_TAGS, np.float32), "move": np.zeros((N_TAGS, N_TAGS), np.float32)}
        for side in "fb":
            self.w |= {f"x{side}": weights(EMBEDDED, 4 * HIDDEN), f"h{side}": weights(HIDDEN, 4 * HIDDEN), f"b{side}": np.zeros(4 * HIDDEN, np.float32)}
            self.w[f"b{side}"][:HIDDEN] = 1  # remember by default

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states over time; gates are stored as forget, input, output, candidate."""
        wx, wh, bias = (self.w[f"{k}{side}"] for k in "xhb")
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        inputs, states, steps = x @ wx + bias, np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            z = inputs[t] + h @ wh
            gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            forget, enter, leave = np.split(gates, 3, axis=1)
            before, old = h, c
            c = forget * old + enter * new
            h = leave * (squashed := np.tanh(c))
            states[t] = h
            steps.append((t, before, old, forget, enter, leave, new, squashed))
        return states, steps

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Score of each tag at each character; ``chars`` is (windows, characters)."""
        x = self.w["embed"][chars.T]
        both = np.concatenate([self._lstm(x, side)[0] for side in "fb"], axis=2)
        return (both @ self.w["out"] + self.w["bias"]).transpose(1, 0, 2)

    def gradients(self, chars: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """CRF loss per window and its gradient, by backpropagation through time."""
        x, (length, n) = self.w["embed"][chars.T], chars.T.shape
        runs = {side: self._lstm(x, side) for side in "fb"}
        both = np.concatenate([runs[side][0] for side in "fb"], axis=2)
        score, move, gold = both @ self.w["out"] + self.w["bias"], self.w["move"], gold.T

        def total(values: np.ndarray, axis: int) -> np.ndarray:
            top = values.max(axis, keepdims=True)
            return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)

        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, length):
            ahead[t] = score[t] + total(ahead[t - 1][:, :, None] + move, 1)
            s = length - 1 - t
            behind[s] = total(move + (score[s + 1] + behind[s + 1])[:, None, :], 2)
        whole = total(ahead[-1], 1)
        d_score = np.exp(ahead + behind - whole[:, None])
        steps = ahead[:-1, :, :, None] + move + (score[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]
        d_move = np.exp(steps).sum((0, 1))
        np.subtract.at(d_move, (gold[:-1], gold[1:]), 1)
        place = np.arange(length)[:, None], np.arange(n), gold
        loss = float((whole - score[place].sum(0) - move[gold[:-1], gold[1:]].sum(0)).mean())
        d_score[place] -= 1

        grads = {"out": np.tensordot(both, d_score, ((0, 1), (0, 1))), "bias": d_score.sum((0, 1)), "move": d_move}
        d_both, d_x = d_score @ self.w["out"].T, np.zeros_like(x)
        for i, side in enumerate("fb"):
            wh, d_states = self.w[f"h{side}"], d_both[:, :, i * HIDDEN : (i + 1) * HIDDEN]
            d_z, d_h, d_c, d_wh = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), 0, 0, np.zeros_like(wh)
            for t, before, old, forget, enter, leave, new, squashed in reversed(runs[side][1]):
                d_h = d_h + d_states[t]
                d_c = d_c + d_h * leave * (1 - squashed**2)
                parts = (d_c * old * forget * (1 - forget), d_c * new * enter * (1 - enter), d_h * squashed * leave * (1 - leave), d_c * enter * (1 - new**2))
                d_z[t] = np.concatenate(parts, axis=1)
                d_wh += before.T @ d_z[t]
                d_h, d_c = d_z[t] @ wh.T, d_c * forget
            grads |= {f"h{side}": d_wh, f"x{side}": np.tensordot(x, d_z, ((0, 1), (0, 1))), f"b{side}": d_z.sum((0, 1))}
            d_x += d_z @ self.w[f"x{side}"].T
        grads["embed"] = np.zeros_like(self.w["embed"])
        np.add.at(grads["embed"], chars.T, d_x)
        return loss, {k: g / n for k, g in grads.items()}

    def fit(self, chars: np.ndarray, gold: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.01) -> float:
        """Train with Adam; returns the mean loss of the last pass."""
        rng, steps, losses = np.random.default_rng(0), 0, [0.0]
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for epoch in range(epochs):
            order, losses = rng.permutation(len(chars)), []
            for at in range(0, len(chars), batch):
                loss, grads = self.gradients(chars[order[at : at + batch]], gold[order[at : at + batch]].astype(np.int64))
                losses.append(loss)
                steps += 1
                size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
                for k, g in grads.items():
                    g = g * min(1, 5 / (size + 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    step = first[k] / (1 - 0.9**steps) / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-6)
                    self.w[k] = (self.w[k] - rate * 0.7**epoch * step).astype(np.float32)
        return float(np.mean(losses or [0.0]))

    def decode(self, score: np.ndarray) -> np.ndarray:
        """The best tag sequence for one stretch of characters."""
        move, best, back = self.w["move"], score[0], np.empty(score.shape, np.int8)
        for t in range(1, len(score)):
            options = best[:, None] + move
            back[t] = options.argmax(0)
            best = options.max(0) + score[t]
        out = np.empty(len(score), np.int8)
        out[-1] = best.argmax()
        for t in range(len(score) - 1, 0, -1):
            out[t - 1] = back[t, out[t]]
        return out


def stretches(text: str) -> list[tuple[int, int]]:
    """Joined ranges of the windows that hold a digit or an ``@``, as window numbers."""
    out: list[tuple[int, int]] = []
    at = 0
    while found := ANCHOR.search(text, at):
        last = found.start() // STRIDE
        first = max(0, last - WINDOW // STRIDE + 1)
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], last + 1
        else:
            out.append((first, last + 1))
        at = (last + 1) * STRIDE
    return out


def learned_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans the tagger finds in each text; windows of all texts are scored together."""
    ranges = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    # From each window the part nearest to its middle counts, and the outer ones' edges.
    edge = (WINDOW - STRIDE) // 2
    for group in grouped(ranges, 2000):
        windows = []
        for i, a, b in group:
            chars = characters(texts[i][a * STRIDE : (b - 1) * STRIDE + WINDOW])
            padded = np.full((b - a - 1) * STRIDE + WINDOW, 32, np.int16)
            padded[: len(chars)] = chars
            windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        scores, at = tagger.scores(np.concatenate(windows)), 0
        for (i, a, _), mine in zip(group, windows, strict=True):
            own, at = scores[at : at + len(mine)], at + len(mine)
            middle = own[:, edge : edge + STRIDE].reshape(-1, N_TAGS)
            joined = np.concatenate([own[0, :edge], middle, own[-1, edge + STRIDE :]])
            start, length = a * STRIDE, min(len(joined), len(texts[i]) - a * STRIDE)
            spans = spans_of(tagger.decode(joined[:length]), start)
            found[i] += [s for s in spans if ANCHOR.search(texts[i], s[1], s[2])]
    return found


def grouped(ranges: list[tuple[int, int, int]], n_windows: int) -> Iterator[list[tuple[int, int, int]]]:
    """Ranges in groups of about ``n_windows`` windows."""
    group, size = [], 0
    for x in ranges:
        group.append(x)
        size += x[2] - x[1]
        if size >= n_windows:
            yield group
            group, size = [], 0
    if group:
        yield group


def spans_of(found: np.ndarray, start: int) -> list[Span]:
    """Spans of a tag sequence; one that does not begin with a first-character tag is none."""
    out, at = [], 0
    for at in np.flatnonzero(found % 2 == 1).tolist():
        end, inner = at + 1, found[at] + 1
        while end < len(found) and found[end] == inner:
            end += 1
        out.append(((int(found[at]) - 1) // 2, start + at, start + end))
    return out


def training_windows(docs: DataFrame, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows with their tags, from a bounded sample of ``text, spans`` rows.

    Takes windows around places with a digit or ``@``; those of the smallest hashes
    are used, at most ``TRAIN_ROWS``, so the sample depends on the rows alone.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            texts, codes, gold = batch.column("text").to_pylist(), [], []
            labels = batch.column("spans").to_pylist() if "spans" in batch.schema.names else [None] * len(texts)
            for text, spans in zip(texts, labels, strict=True):
                if not text or not ANCHOR.search(text):
                    continue
                spans = exact_spans(text) if spans is None else [(KINDS.index(s["kind"]), s["start"], s["end"]) for s in spans]
                chars, marks = characters(text), tags(len(text), spans)
                for a in (x for first, stop in stretches(text) for x in range(first, stop)):
                    window = np.full((2, WINDOW), [[32], [0]], np.int16)
                    part = slice(a * STRIDE, a * STRIDE + WINDOW)
                    window[:, : len(chars[part])] = chars[part], marks[part]
                    codes.append(window[0].tobytes())
                    gold.append(window[1].tobytes())
            yield pa.RecordBatch.from_pydict({"chars": pa.array(codes, pa.binary()), "tags": pa.array(gold, pa.binary())})

    columns = [c for c in ("text", "spans") if c in docs.columns]
    windows = docs.select(columns).mapInArrow(run, "chars binary, tags binary").distinct()
    windows = write_and_read(windows, new_run_dir(docs.sparkSession, "tagger"))
    # Tasks send the driver only the share of lowest hashes that is sure to hold the sample.
    share = min(1.0, 4 * TRAIN_ROWS / max(1, windows.count()))
    order = F.xxhash64("chars", "tags", F.lit(seed))
    low = windows.filter(order <= F.lit(min((1 << 63) - 1, int((1 << 64) * share) - (1 << 63))))
    rows = low.orderBy(order, "chars", "tags").limit(TRAIN_ROWS).collect()
    both = [np.frombuffer(b"".join(r[i] for r in rows), np.int16).reshape(-1, WINDOW) for i in (0, 1)]
    return both[0], both[1]


def train(docs: DataFrame) -> Tagger:
    """A tagger trained on labelled rows ``text, spans`` (array of kind, start, end).

    Without a column ``spans``, what the exact patterns find serves as labels.
    """
    tagger = Tagger()
    tagger.fit(*training_windows(docs), EPOCHS)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id, exact, spans``: arrays of kind, start and end in code points, end exclusive.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``spans``
    holds the exact spans and those of the tagger that overlap none of them.  Both
    are sorted by kind in the order of ``KINDS``, then start.  Null and empty texts
    have none; repeated rows come back as often as they occur.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            both = all_spans(sent.value, [t or "" for t in batch.column("text").to_pylist()])
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in x] for x in spans], SPANS_TYPE) for spans in both]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "exact", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, exact {SPANS}, spans {SPANS}")


SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def all_spans(tagger: Tagger, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """Exact spans of each text, and these with the tagger's that overlap none of them."""
    exact = [sorted(exact_spans(t)) for t in texts]
    every = []
    for known, new in zip(exact, learned_spans(tagger, texts), strict=True):
        every.append(sorted(known + [s for s in new if not any(s[1] < end and start < s[2] for _, start, end in known)]))
    return exact, every


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    All other columns and null texts stay as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            texts = batch.column("text").to_pylist()
            spans = all_spans(sent.value, [t or "" for t in texts])[1]
            new = [t and masked(t, s) for t, s in zip(texts, spans, strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def masked(text: str, spans: list[Span]) -> str:
    """The text with its spans replaced; of spans that overlap, the first one's kind is shown."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
