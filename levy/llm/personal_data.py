"""Personal data in texts: patterns, and a skip-chain conditional random field that adds what they miss.

Patterns find mail and network addresses, card and phone numbers.  Other
words with a digit or an at sign may be personal data too, such as a phone
number that is written in full once and without its prefix later.  They are
labelled together with the pattern matches: each is a node of a graph, with
links between neighbours and, as skip links, between words whose digits or
letters are the same, however far apart.  A word that repeats a match is
linked to that match only.  Loopy message passing gives each node its label
probabilities, so equal words get equal labels across a document.

The field's factors are learned from the patterns' own matches in a bounded
sample of documents (``SAMPLE``): how often words of a shape carry a label,
and how often linked words agree.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import read_table
from levy.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)
#: Documents that the factors are learned from at most (in expectation).
SAMPLE = 20_000
#: Probability from which a word counts as personal data though no pattern matches it.
SURE = 0.9
ROUNDS, DAMPING = 30, 0.5
#: Bytes of text whose words are labelled at once; a longer text is taken alone.
TOGETHER = 1 << 20

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD_START = re.compile(r"[0-9@]")
_SPACES = " \t\n\x0b\x0c\r"
_WORD_END = re.compile(r"[ \t-\r]|\Z")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str):
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        match = _DOMAIN.match(text, at + 1) if begin < at else None
        if match:
            free = match.end()
            yield begin, free
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all pattern matches, by start and kind.

    Matches of one kind don't overlap, those of different kinds may.  Time is
    linear in the text, whatever it holds.
    """
    out = [(a, b, 0) for a, b in _emails(text)]
    for m in _DOTTED.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            out.append((*m.span(), 1))
    for m in _DIGITS.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((*m.span(), 3))
    return sorted(out, key=lambda s: (s[0], s[2]))


def other_words(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Words with a digit or an at sign that no span of ``taken`` touches, without outer punctuation."""
    out, at, i, reach = [], 0, 0, 0
    while m := _WORD_START.search(text, at):
        begin, end = m.start(), _WORD_END.search(text, m.start()).start()
        while begin > at and text[begin - 1] not in _SPACES:
            begin -= 1
        at = end
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if reach > begin:
            continue
        while end > begin and not text[end - 1].isalnum():
            end -= 1
        while begin < end and not (text[begin].isalnum() or text[begin] == "+"):
            begin += 1
        if begin < end:
            out.append((begin, end))
    return out


def shape(word: str) -> int:
    """A number for the kind of characters a word is made of."""
    digits = len(_NOT_DIGIT.sub("", word))
    sizes = sum(digits >= least for least in (1, 4, 7, 9, 12, 20))
    return ((sizes * 4 + min(word.count("."), 3)) * 2 + ("@" in word)) * 4 + any(c.isalpha() for c in word) * 2 + word.startswith("+")


def likeness(word: str) -> str | None:
    """What similar words have in common: their last seven digits, or else their letters and digits."""
    digits = _NOT_DIGIT.sub("", word)
    if len(digits) >= 7 and len(digits) * 2 >= len(word):
        return digits[-7:]
    name = "".join(c for c in word.lower() if c.isalnum())
    return name if len(name) >= 5 else None


def graph(texts: list[str]):
    """Nodes and links of several texts: (row, start, end, known label or -1, shape) and (node, node, is skip link).

    Words that repeat a match hang on that match alone.  How neighbours agree
    is learned without such words, so it says nothing about them, and they
    get the same label wherever and however often they stand.
    """
    nodes, links = [], []
    for row, text in enumerate(texts):
        spans = pattern_spans(text)
        words = [(a, b, -1) for a, b in other_words(text, spans)]
        first, alike, repeats = len(nodes), {}, set()
        for a, b, kind in sorted([*spans, *words]):
            word = text[a:b]
            if (key := likeness(word)) is not None:
                alike.setdefault(key, []).append(len(nodes))
            nodes.append((row, a, b, kind, shape(word)))
        for same in alike.values():
            # Straight to one node: from word to word, evidence would fade.
            match = next((node for node in same if nodes[node][3] >= 0), None)
            centre = same[0] if match is None else match
            links += [(centre, node, 1) for node in same if node != centre]
            if match is not None:
                repeats.update(node for node in same if nodes[node][3] < 0)
        chain = [node for node in range(first, len(nodes)) if node not in repeats]
        links += [(a, b, 0) for a, b in zip(chain, chain[1:])]
    return nodes, links


def label_nodes(nodes, links, words_of_shape: np.ndarray, agreement: np.ndarray) -> np.ndarray:
    """Label probabilities of every node by loopy message passing."""
    known, kinds = np.array([n[3] for n in nodes]), np.array([n[4] for n in nodes])
    own = np.where(known[:, None] < 0, words_of_shape[kinds], np.where(np.arange(NOTHING + 1) == known[:, None], 0.0, -np.inf))
    if not links:
        return _normal(own)
    pairs = np.array(links)
    start, end = np.concatenate((pairs[:, 0], pairs[:, 1])), np.concatenate((pairs[:, 1], pairs[:, 0]))
    half, factor = len(pairs), np.exp(agreement)[np.concatenate((pairs[:, 2], pairs[:, 2]))]
    back = np.concatenate((np.arange(half, 2 * half), np.arange(half)))
    sent = np.zeros((2 * half, NOTHING + 1))
    for _ in range(ROUNDS):
        total = own + _gathered(sent, end, len(nodes))
        out = _normal(total[start] - sent[back])
        new = np.log(np.einsum("ea,eab->eb", out, factor) + 1e-30)
        new -= new.max(1, keepdims=True)
        change = np.abs(new - sent).max()
        sent = DAMPING * sent + (1 - DAMPING) * new
        if change < 1e-3:
            break
    return _normal(own + _gathered(sent, end, len(nodes)))


def _gathered(messages: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(to, column, n) for column in messages.T], 1)


def _normal(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _counted(batches):
    """How often shapes carry labels (link -1) and linked nodes have which labels (link 0 or 1)."""
    seen: Counter = Counter()
    for batch in batches:
        texts = batch.column("text")
        for first, end in slices(batch.num_rows, texts, TOGETHER):
            nodes, links = graph([t or "" for t in texts.slice(first, end - first).to_pylist()])
            labels = [n[3] if n[3] >= 0 else NOTHING for n in nodes]
            # A word that repeats a match is what patterns miss: no evidence that such words are nothing.
            missed = {x for a, b, kind in links if kind and (labels[a] == NOTHING) != (labels[b] == NOTHING) for x in (a, b) if labels[x] == NOTHING}
            seen.update((-1, n[4], label) for i, (n, label) in enumerate(zip(nodes, labels)) if i not in missed)
            seen.update((kind, labels[a], labels[b]) for a, b, kind in links if a not in missed and b not in missed)
    rows = [(*key, n) for key, n in seen.items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], ["link", "a", "b", "n"])


def learn_factors(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """(log share of each label per shape, log agreement of labels over neighbour and skip links)."""
    n = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) / 1e6
    rows = docs.filter(draw < sample / max(n, 1)).select("text").mapInArrow(_counted, "link long, a long, b long, n long")
    # A few thousand rows at most: shapes and labels are few.
    counts = rows.groupBy("link", "a", "b").agg(F.sum("n").alias("n")).collect()
    shapes, pairs = np.full((7 * 4 * 2 * 4, NOTHING + 1), 0.1), np.full((2, NOTHING + 1, NOTHING + 1), 20.0)
    shapes[:, NOTHING] = 1.0
    pairs[1] = 0.01 + 5 * np.eye(NOTHING + 1)
    for link, a, b, count in counts:
        if link < 0:
            shapes[a, b] += count
        else:
            pairs[link, a, b] += count / 2
            pairs[link, b, a] += count / 2
    # How much likelier two labels meet than they would by chance.
    share = pairs.sum(2) / pairs.sum((1, 2))[:, None]
    met = pairs / pairs.sum((1, 2))[:, None, None]
    return np.log(shapes / shapes.sum(1, keepdims=True)), np.log(met / (share[:, :, None] * share[:, None, :]))


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, pattern_spans and spans, arrays of (kind, start, end) by start and kind.

    Positions count characters, the end excluded.  ``spans`` holds all
    pattern matches and what the field adds.  Null and empty texts have none.
    """
    of_shape, agreement = learn_factors(docs, sample)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            for first, end in slices(batch.num_rows, batch.column("text"), TOGETHER):
                part = batch.slice(first, end - first)
                nodes, links = graph([t or "" for t in part.column("text").to_pylist()])
                base, every = [[] for _ in range(part.num_rows)], [[] for _ in range(part.num_rows)]
                chances = label_nodes(nodes, links, of_shape, agreement) if nodes else ()
                for (row, a, b, known, _), p in zip(nodes, chances):
                    kind = known if known >= 0 else int(np.argmax(p))
                    if known >= 0:
                        base[row].append((a, kind, b))
                    if known >= 0 or kind != NOTHING and p[kind] >= SURE:
                        every[row].append((a, kind, b))
                columns = [
                    pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)] for spans in found], spans_type)
                    for found in (base, every)
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "pattern_spans", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pattern_spans {spans}, spans {spans}")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: matches per pattern, their digest, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))
