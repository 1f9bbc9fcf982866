"""Personal data in documents: patterns find the sure cases, a skip-chain random field the rest.

Words with a digit or an at sign are labelled as part of an e-mail address, IP address,
card number, phone number or none of these; all other words are none.  Neighbouring
words share a potential, as in a linear chain.  A word also shares one with the next
word in the document that is the same or similar, however far away.  Loopy message passing
then makes the labels of repeated data agree, so a number that is complete in one place is
also found where only a part of it stands.  The field learns from what the patterns find.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KINDS = ("email", "ip", "card", "phone")
SPACE = " \t\n\v\f\r"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD_END = re.compile(r"[\x20\x09-\x0D]")

#: No card or phone number has more digits.
MOST_DIGITS = 19
#: Hashed features, and how many a word has.
FEATURES, PER_WORD = 1 << 14, 6
_SHAPE = bytes(48 if 48 <= c < 58 else 97 if c >= 128 or chr(c).isalpha() else c for c in range(256))
_LETTERS = re.compile(rb"a+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all that the patterns find, by kind and place; time grows with the text's length."""
    found, after = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            after = m.end()
            found.append((0, start, after))
    for m in DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                found.append((1, at, end))
            at = end + 1
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append((3, *m.span()))
    return found


class Words(NamedTuple):
    """The words of some texts that have a digit or an at sign, in order.

    chained: the word follows the one before it directly; similar: the earlier word of
    the same text, with the same key, that is nearest (-1: none).
    """
    spans: np.ndarray
    features: np.ndarray
    chained: np.ndarray
    similar: np.ndarray


def _shape(word: str) -> bytes:
    """Digits as 0 and runs of letters as a."""
    return _LETTERS.sub(b"a", word.encode("utf-8", "replace").translate(_SHAPE))[:40]


def similarity_key(word: str) -> str:
    """Equal for words that are likely the same data: the last seven digits, or the name before an at sign."""
    name, at, _ = word.partition("@")
    if at and name:
        return name.lower()
    digits = "".join(c for c in word if c in "0123456789")
    return digits[-7:] if len(digits) >= 7 else word.strip(".,;:!?()").lower()


def telling_words(text: str) -> Words:
    spans, features, chained, similar, last = [], [], [], [], {}
    at, end = 0, -1
    while hit := TELLING.search(text, at):
        start = hit.start()
        while start > at and text[start - 1] not in SPACE:
            start -= 1
        chained.append(end >= 0 and not text[end:start].strip(SPACE))
        stop = WORD_END.search(text, hit.end())
        at = end = stop.start() if stop else len(text)
        word = text[start:end]
        before, behind = text[max(0, start - 30):start].split(), text[end:end + 30].split()
        before, behind = before[-1] if before else "", behind[0] if behind else ""
        bare = _shape(word.strip(".,;:!?*#$%&\"'"))
        values = (bare, b"%d" % min(20, bare.count(b"0")), _shape(before), _shape(behind), before.lower().encode("utf-8", "replace"), b"")
        features.append([zlib.crc32(b"%d" % k + v) % FEATURES for k, v in enumerate(values)])
        key = similarity_key(word)
        similar.append(last.get(key, -1))
        last[key] = len(spans)
        spans.append((start, end))
    return Words(np.array(spans, np.int64).reshape(-1, 2), np.array(features, np.int64).reshape(-1, PER_WORD),
                 np.array(chained, bool), np.array(similar, np.int64))


def joined(parts: list[Words]) -> Words:
    """The words of several texts one after another."""
    first = np.cumsum([0] + [len(p.spans) for p in parts])
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    shift = np.repeat(first[:-1], np.diff(first))
    return Words(*columns[:3], np.where(columns[3] >= 0, columns[3] + shift, -1))


def word_labels(spans: np.ndarray, found: list[Span]) -> np.ndarray:
    """1 + kind of the span that overlaps each word, or 0; of several the first kind."""
    labels = np.zeros(len(spans), np.int64)
    for kind, start, end in reversed(found):
        labels[np.searchsorted(spans[:, 1], start, "right"):np.searchsorted(spans[:, 0], end)] = kind + 1
    return labels


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def beliefs(own: np.ndarray, links: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = 30) -> np.ndarray:
    """Label probabilities of nodes with log potentials `own`, by loopy message passing.

    Each of `links` (a, b, shared) joins the nodes a[e] and b[e] under the log potentials
    `shared`.  All messages are renewed at once, half-way to their new value, until they
    settle.  Without loops the result nears the exact one.
    """
    n, k = own.shape
    ways = [way for a, b, shared in links for way in ((a, b, np.exp(shared)), (b, a, np.exp(shared.T)))]
    messages = [np.zeros((len(source), k)) for source, _, _ in ways]

    def totals() -> np.ndarray:
        return own + sum(np.stack([np.bincount(target, m[:, y], n) for y in range(k)], axis=1)
                         for m, (_, target, _) in zip(messages, ways, strict=True))

    for _ in range(rounds):
        total, moved, settled = totals(), [], True
        for i, (source, _, shared) in enumerate(ways):
            rest = total[source] - messages[i ^ 1]
            new = np.log(np.exp(rest - rest.max(axis=1, keepdims=True)) @ shared)
            new -= log_sum(new, 1)[:, None]
            settled &= bool(np.abs(new - messages[i]).max(initial=0) < 1e-4)
            moved.append((messages[i] + new) / 2)
        messages = moved
        if settled:
            break
    total = totals()
    return np.exp(total - log_sum(total, 1)[:, None])


class SkipChainField:
    """Weights of word features, of neighbouring labels and of labels of similar words."""

    def __init__(self):
        k = len(KINDS) + 1
        self.features, self.chain = np.zeros((FEATURES, k)), np.zeros((k, k))
        # Similar words agree unless the examples say otherwise.
        self.agree = 6.0 * np.eye(k)
        self.agree[0, 0] = 0.0

    def _own(self, words: Words) -> np.ndarray:
        """Potentials of each word by itself and by neighbours that are none of the kinds."""
        follows = words.chained
        leads = np.append(follows[1:], False)[:len(follows)]
        return self.features[words.features].sum(axis=1) + ~follows[:, None] * self.chain[0] + ~leads[:, None] * self.chain[:, 0]

    def probabilities(self, words: Words, known: np.ndarray | None = None) -> np.ndarray:
        """Each word's label probabilities; `known` labels other than 0 are taken as given."""
        after, later = np.flatnonzero(words.chained), np.flatnonzero(words.similar >= 0)
        own = self._own(words)
        if known is not None:
            own[known > 0] = np.where(np.eye(own.shape[1], dtype=bool)[known[known > 0]], 0.0, -30.0)
        return beliefs(own, [(after - 1, after, self.chain), (words.similar[later], later, self.agree)])

    def fit(self, words: Words, labels: np.ndarray, steps: int = 150, rate: float = 0.3, pull: float = 1e-4) -> SkipChainField:
        """Maximises the pseudo-likelihood: each word's label given those of its neighbours and similar words.

        A word without a label that is similar to one with a label teaches nothing: it may be the same data.
        """
        if not len(labels):
            return self
        after, later = np.flatnonzero(words.chained), np.flatnonzero(words.similar >= 0)
        before, earlier = after - 1, words.similar[later]
        sure = np.ones(len(labels), bool)
        for a, b in ((earlier, later), (later, earlier)):
            sure[a[(labels[a] == 0) & (labels[b] > 0)]] = False
        same = sure[earlier] & sure[later]
        earlier, later = earlier[same], later[same]
        truth = np.eye(len(KINDS) + 1)[labels]
        weights = [self.features, self.chain, self.agree]
        start, squares = [w.copy() for w in weights], [np.full_like(w, 1e-8) for w in weights]
        lone = [~words.chained, ~np.append(words.chained[1:], False)]
        for _ in range(steps):
            score = self._own(words)
            np.add.at(score, after, self.chain[labels[before]])
            np.add.at(score, before, self.chain[:, labels[after]].T)
            np.add.at(score, later, self.agree[labels[earlier]])
            np.add.at(score, earlier, self.agree[:, labels[later]].T)
            miss = (np.exp(score - log_sum(score, 1)[:, None]) - truth) * sure[:, None] / len(labels)
            slopes = [np.zeros_like(w) for w in weights]
            flat = words.features.ravel()
            for y in range(truth.shape[1]):
                slopes[0][:, y] = np.bincount(flat, np.repeat(miss[:, y], PER_WORD), FEATURES)
            for slope, first, second in ((slopes[1], before, after), (slopes[2], earlier, later)):
                slope += truth[first].T @ miss[second] + miss[first].T @ truth[second]
            slopes[1][0] += miss[lone[0]].sum(axis=0)
            slopes[1][:, 0] += miss[lone[1]].sum(axis=0)
            for w, w0, slope, square in zip(weights, start, slopes, squares, strict=True):
                slope += pull * (w - w0)
                square += slope ** 2
                w -= rate * slope / np.sqrt(square)
        return self


def fit_field(docs: DataFrame, max_docs: int = 8000, max_words: int = 1000) -> SkipChainField:
    """A field learned from what the patterns find in at most max_docs documents, drawn by a hash of
    doc_id, and in the first max_words telling words of each.  These words' features come to the driver."""
    ids = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                words = telling_words(text)
                labels = word_labels(words.spans, pattern_spans(text)) if len(words.spans) else words.similar
                if len(labels):
                    rows.append({"key": doc} | {k: v[:max_words].astype(np.int64).tobytes() for k, v in
                                                {"labels": labels, **words._asdict()}.items()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = ["labels", *Words._fields]
    schema = pa.schema([("key", pa.int64()), *[(c, pa.binary()) for c in names]])
    rows = (docs.join(F.broadcast(ids), "doc_id").select(F.xxhash64("doc_id").alias("key"), "text")
            .mapInArrow(extract, "key long, " + ", ".join(f"{c} binary" for c in names)).collect())
    parts, labels = [], [np.zeros(0, np.int64)]
    for row in sorted(rows, key=lambda r: (r.key, bytes(r.spans))):
        known, spans, features, chained, similar = (np.frombuffer(bytes(row[c]), np.int64) for c in names)
        parts.append(Words(spans.reshape(-1, 2), features.reshape(-1, PER_WORD), chained.astype(bool), similar))
        labels.append(known)
    return SkipChainField().fit(joined(parts), np.concatenate(labels)) if parts else SkipChainField()


def added_spans(text: str, words: Words, chances: np.ndarray, known: np.ndarray, least: float) -> list[Span]:
    """Spans of words without a known label that are of one kind with a probability of at least `least`.

    Neighbours of one kind are joined where they can be groups of one card or phone number.
    """
    out: list[Span] = []
    label = np.where((chances.max(axis=1) >= least) & (known == 0), chances.argmax(axis=1), 0)
    last = -2
    for i in np.flatnonzero(label):
        start, end = words.spans[i].tolist()
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if start == end:
            continue
        kind = int(label[i]) - 1
        if last == i - 1 and words.chained[i] and out[-1][0] == kind and KINDS[kind] in ("card", "phone"):
            if sum(c in "0123456789" for c in text[out[-1][1]:end]) <= MOST_DIGITS:
                start = out.pop()[1]
        out.append((kind, start, end))
        last = i
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, field: SkipChainField, least: float = 0.5, words_at_once: int = 20_000) -> DataFrame:
    """Personal data in the text of docs (doc_id, text), one row per document.

    n_email, n_ip, n_card and n_phone count what the patterns find, and base_sha256 is
    the hash of these spans.  `spans` lists them and those that the field adds, as
    kind:start:end in code points, by kind and place.  Added spans consist of words that no
    pattern touched.  A null text counts as empty and has no spans; repeated rows are
    judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    counts = [f"n_{k}" for k in KINDS]
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), *[(c, pa.int64()) for c in counts],
                        ("base_sha256", pa.string()), ("spans", pa.string())])

    def report(ids: tuple, texts: tuple, found: tuple, words: tuple) -> pa.RecordBatch:
        every, at = [list(f) for f in found], 0
        known = [word_labels(w.spans, f) for w, f in zip(words, found, strict=True)]
        chances = shared.value.probabilities(joined(words), np.concatenate(known))
        for i, labels in enumerate(known):
            if len(labels):
                every[i] += added_spans(texts[i], words[i], chances[at:at + len(labels)], labels, least)
                at += len(labels)
        kinds = [[k for k, _, _ in f] for f in found]
        columns = [ids, *[[k.count(kind) for k in kinds] for kind in range(len(KINDS))],
                   [hashlib.sha256(_listed(f).encode()).hexdigest() for f in found], [_listed(e) for e in every]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                words = telling_words(text)
                rows.append((doc, text, pattern_spans(text), words) if len(words.spans) else (doc, "", [], words))
                waiting += len(words.spans)
                if waiting >= words_at_once:
                    yield report(*zip(*rows, strict=True))
                    rows, waiting = [], 0
            if rows:
                yield report(*zip(*rows, strict=True))

    return docs.select("doc_id", "text").mapInArrow(find, ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *[f"{c} long" for c in counts],
                                                                     "base_sha256 string, spans string"]))
