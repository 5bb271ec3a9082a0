"""Personal data in text: exact patterns, and a conditional random field for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that patterns and check
digits settle. Passwords, keys and tokens have none, and numbers that run into each other or lack a
plus escape the patterns; a linear-chain conditional random field finds them by the shape of a word
(its letters, digits and marks) and by the words before it. It is trained on a small labelled table
and decoded by Viterbi over each document as a whole.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import text_or_empty

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
LABELS = ("other", *KINDS, SECRET)
#: Words decoded at once, words remembered, and the longest word that is.
BLOCK_WORDS, CACHED_WORDS, CACHED_LENGTH = 400_000, 400_000, 256

MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: A match never ends inside a run of digits, so none needs to start inside one.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")
LUHN_DOUBLE = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outward from each ``@``, so long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        free = at + 1
        if host:
            yield start, host.end()
            free = host.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(LUHN_DOUBLE[v] for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four patterned kinds, by kind and start: the leftmost matches that don't
    overlap; a match that fails its check is dropped and not tried again in part."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


#: Words that announce a secret, a phone or card number or an address, in lower case without marks.
CUES = {w: i for i, w in enumerate("token secret password passwd pwd key apikey api_key access_key secret_key credential bearer passphrase passwort contraseña phone tel telephone telefon téléphone teléfono mobile fax call card karte carte tarjeta host server ip".split(), 1)}
ASSIGN = len(CUES) + 1
N_CUES = ASSIGN + 1
SHAPES = bytes(ord("d") if chr(b).isdigit() and b < 128 else ord("X") if 65 <= b <= 90 else ord("x") if b >= 128 or 97 <= b <= 122 else b for b in range(256))
MARKS = b"@.+-_/=:\"'|$!&%#*()"
N_FEATURES = 1 + 8 + 8 + 6 + 6 + len(MARKS) + 3


#: Name and equals sign of a field in the query of a URL.
QUERY_FIELD = re.compile(r"[?&]([\w.-]+)=(?=\w)")


def _fields_apart(text: str) -> str:
    """The text, equally long, with spaces between the names and values of URL queries and unspaced JSON."""
    for mark, spaced in (('":', '" '), (',"', ' "'), ('{"', ' "'), ('"}', '" ')):
        text = text.replace(mark, spaced)
    return QUERY_FIELD.sub(r" \1 ", text) if "=" in text and ("?" in text or "&" in text) else text


def cue_of(word: str) -> int:
    return ASSIGN if word in ("=", ":", ":=", "is") else CUES.get(word.strip("\"':=.,;()").lower(), 0)


def shape_features(shape: bytes) -> list[int]:
    """Numbers of the binary features of a word shape: sizes, changes between letters and digits,
    marks it holds, and capitals."""
    upper, lower, digits = shape.count(b"X"), shape.count(b"x"), shape.count(b"d")
    letters = upper + lower
    changes = sum(shape.count(pair) for pair in (b"xd", b"dx", b"Xd", b"dX"))
    size = lambda n: min(7, n.bit_length() if n < 16 else 5 + (n >= 24) + (n >= 36))
    on = [0, 1 + size(digits), 9 + size(letters), 17 + min(5, changes), 23 + min(5, len(shape) // 8)]
    on += [29 + i for i, mark in enumerate(MARKS) if mark in shape]
    flags = (upper > 0 and lower > 0 and digits > 0, upper == letters > 0, digits > 0 and letters > 0)
    return on + [29 + len(MARKS) + i for i, flag in enumerate(flags) if flag]


@dataclass
class Tagger:
    """Weights of a label given a word's shape, the cues one and two words before, and the label before."""

    shape: np.ndarray
    cues: np.ndarray
    moves: np.ndarray

    @classmethod
    def zero(cls) -> Tagger:
        n = len(LABELS)
        return cls(np.zeros((N_FEATURES, n)), np.zeros((2, N_CUES, n)), np.zeros((n, n)))


def _sequence(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shape features (words by features) and the two preceding cues of each word."""
    shapes = np.zeros((len(words), N_FEATURES))
    for i, word in enumerate(words):
        shapes[i, shape_features(word.encode("utf-8", "surrogatepass").translate(SHAPES))] = 1
    cues = np.array([0, 0, *map(cue_of, words)])
    return shapes, np.stack([cues[1:-1], cues[:-2]])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def train_tagger(labelled: Iterable[tuple[str, str]], rounds: int = 150, rate: float = 0.3, decay: float = 0.002) -> Tagger:
    """Maximum likelihood with a quadratic penalty, by forward-backward over the labelled table.

    ``labelled`` has pairs of a line and its labels, one per word, separated by spaces.
    """
    rows = [(*_sequence(line.split()), np.array([LABELS.index(label) for label in labels.split()])) for line, labels in labelled]
    rows = [row for row in rows if len(row[2])]
    model = Tagger.zero()
    seen = [np.full_like(w, 1e-6) for w in (model.shape, model.cues, model.moves)]
    for _ in range(rounds):
        slopes = [-decay * len(rows) * w for w in (model.shape, model.cues, model.moves)]
        for shapes, cues, gold in rows:
            score = shapes @ model.shape + model.cues[0, cues[0]] + model.cues[1, cues[1]]
            n = len(gold)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for t in range(1, n):
                ahead[t] = score[t] + _log_sum(ahead[t - 1][:, None] + model.moves, 0)
            for t in range(n - 2, -1, -1):
                back[t] = _log_sum(model.moves + (score[t + 1] + back[t + 1])[None], 1)
            total = _log_sum(ahead[-1], 0)
            miss = -np.exp(ahead + back - total)
            miss[np.arange(n), gold] += 1
            slopes[0] += shapes.T @ miss
            for k in (0, 1):
                np.add.at(slopes[1][k], cues[k], miss)
            if n > 1:
                slopes[2] -= np.exp(ahead[:-1, :, None] + model.moves + (score[1:] + back[1:])[:, None] - total).sum(0)
                np.add.at(slopes[2], (gold[:-1], gold[1:]), 1)
        for weight, slope, square in zip((model.shape, model.cues, model.moves), slopes, seen):
            square += slope**2
            weight += rate * slope / np.sqrt(square)
    return model


class _Rows(dict):
    """Row of the emission table, and cue, by word; words of equal features share a row."""

    def __init__(self, model: Tagger):
        self.model, self.table, self.by_features, self.by_shape = model, [], {}, {}

    def __missing__(self, word: str) -> int:
        shape = word.encode("utf-8", "surrogatepass").translate(SHAPES)
        row = self.by_shape.get(shape)
        if row is None:
            features = tuple(shape_features(shape))
            row = self.by_features.get(features)
            if row is None:
                row = self.by_features[features] = len(self.table)
                self.table.append(self.model.shape[list(features)].sum(0))
        code = row * N_CUES + cue_of(word)
        if len(word) <= CACHED_LENGTH:
            for cache, name, value in ((self, word, code), (self.by_shape, shape, row)):
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                cache[name] = value
        return code


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best labels of many chains at once; ``scores`` is steps by chains by labels."""
    best, back = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = best[:, :, None] + moves
        back[t] = paths.argmax(1)
        best = paths.max(1) + scores[t]
    labels = np.zeros(scores.shape[:2], np.int8)
    labels[-1] = best.argmax(1)
    for t in range(len(scores) - 1, 0, -1):
        labels[t - 1] = back[t][np.arange(scores.shape[1]), labels[t]]
    return labels


def chain_labels(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best labels of chains that lie end to end; ``starts`` has the first row of each.

    Where "other" leads by more than any neighbours can make up for, it is the label. The runs
    between such words are decoded with "other" at their ends, which gives the best path of the
    whole chain.
    """
    labels = np.zeros(len(scores), np.int8)
    most = np.maximum(0, (moves - moves[:, :1]).max(0)) + np.maximum(0, (moves - moves[:1]).max(1))
    unsettled = np.append((scores[:, :1] - scores < most).any(1), False)
    edge = np.zeros(len(scores) + 1, bool)
    edge[starts] = edge[-1] = True
    at = np.flatnonzero(unsettled)
    heads, tails = at[edge[at] | ~unsettled[at - 1]], at[edge[at + 1] | ~unsettled[at + 1]]
    scores = scores.copy()
    scores[heads[~edge[heads]]] += moves[0]
    scores[tails[~edge[tails + 1]]] += moves[:, 0]
    sizes = tails - heads + 1
    for size in np.unique(sizes):
        run = heads[sizes == size] + np.arange(size)[:, None]
        labels[run] = viterbi(scores[run], moves)
    return labels


def tagged_words(texts: list[str], rows: _Rows) -> list[dict[int, str]]:
    """For each text, the labels by number of its words that the field labels other than "other"."""
    words = [_fields_apart(text).split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.fromiter((row for own in words for row in map(rows.__getitem__, own)), np.int64, sizes.sum())
    if not len(codes):
        return [{} for _ in texts]
    cues = np.concatenate([[0, 0], codes % N_CUES])
    first = np.cumsum(sizes) - sizes
    one, two = cues[1:-1].copy(), cues[:-2].copy()
    starts = first[sizes > 0]
    one[starts], two[starts] = 0, 0
    two[(first[sizes > 1] + 1)] = 0
    model = rows.model
    labels = chain_labels(np.array(rows.table)[codes // N_CUES] + model.cues[0, one] + model.cues[1, two], starts, model.moves)
    found = np.flatnonzero(labels)
    own = [found[slice(*np.searchsorted(found, (a, a + n)))] for a, n in zip(first, sizes)]
    return [{int(i - a): LABELS[labels[i]] for i in numbers} for a, numbers in zip(first, own)]


def secret_words(texts: list[str], rows: _Rows) -> list[np.ndarray]:
    """For each text, the numbers of its words that the field labels as secrets."""
    return [np.array([i for i, kind in tags.items() if kind == SECRET], int) for tags in tagged_words(texts, rows)]


def _is_address(text: str) -> bool:
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


#: Per patterned kind: the most words it takes, what to keep of them, and the test it must pass.
FORMS = {
    "email": (1, re.compile(r"[^\s<>()\[\]\"',;:]+@[^\s<>()\[\]\"',;:]*\w"), lambda s: True),
    "ip": (1, re.compile(r"[0-9A-Fa-f:.]*[0-9A-Fa-f:]"), _is_address),
    "card": (19, re.compile(r"[0-9][0-9\s./-]*[0-9]"), lambda s: 13 <= len(d := NOT_DIGIT.sub("", s)) <= 19 and passes_luhn(d)),
    "phone": (15, re.compile(r"\+?\(?[0-9][0-9\s()./-]*[0-9]"), lambda s: 7 <= len(NOT_DIGIT.sub("", s)) <= 15),
}


def _numbered_spans(text: str, kind: str, words: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """Spans of one patterned kind in adjoining words: from the left, the most words that pass its test."""
    (most, form, passes), at = FORMS[kind], 0
    while at < len(words):
        for stop in range(min(len(words), at + most), at, -1):
            core = form.search(text, words[at][0], words[stop - 1][1])
            if core and passes(core[0]):
                yield kind, *core.span()
                at = stop - 1
                break
        at += 1


def field_spans(text: str, tags: dict[int, str], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the tagged words without the marks around them, where no span of ``taken`` lies, by kind and start."""
    free = lambda start, end: all(end <= a or b <= start for _, a, b in taken)
    runs, secrets, last = [], [], None
    for i, word in enumerate(re.finditer(r"\S+", _fields_apart(text)) if tags else ()):
        kind = tags.get(i)
        if kind == SECRET:
            core = re.search(r"[^\W_](?:.*[^\W_])?", word[0].rpartition("=")[2].rpartition(":")[2] or word[0])
            if core:
                start = word.start() + word[0].rfind(core[0])
                if free(start, start + len(core[0])):
                    secrets.append((SECRET, start, start + len(core[0])))
        elif kind and free(*word.span()):
            if last != (i - 1, kind):
                runs.append((kind, []))
            runs[-1][1].append(word.span())
            last = i, kind
    found = [span for kind, words in runs for span in _numbered_spans(text, kind, words)]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1])) + secrets


def _joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_rows: dict[int, _Rows] = {}


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, the number of spans of each patterned kind, ``pattern_sha256`` of these spans
    and ``spans``: these, then those that only the field finds, with the secrets last.

    A span is written ``kind:start:end`` in code points, the end exclusive; spans are joined by
    commas, in both parts by kind and then start. Null texts are empty and have none. Repeated
    rows get equal results; an empty table gives an empty one.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(tagger), hash(tagger.shape.tobytes())
    schema = ", ".join(f"n_{kind} long" for kind in KINDS) + ", pattern_sha256 string, spans string"

    def describe(texts: list[str]) -> Iterator[tuple]:
        if key not in _rows:
            _rows[key] = _Rows(shared.value)
        for text, tags in zip(texts, tagged_words(texts, _rows[key])):
            spans = pattern_spans(text)
            digest = hashlib.sha256(_joined(spans).encode()).hexdigest()
            counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
            yield *counts, digest, _joined(spans + field_spans(text, tags, spans))

    @F.pandas_udf(schema)
    def find(texts: pd.Series) -> pd.DataFrame:
        out, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text) // 6
            if size > BLOCK_WORDS:
                out += describe(held)
                held, size = [], 0
        return pd.DataFrame(out + list(describe(held)), columns=[*(f"n_{kind}" for kind in KINDS), "pattern_sha256", "spans"])

    return docs.select(F.col(id_col), find(text_or_empty(text_col)).alias("found")).select(id_col, "found.*")
