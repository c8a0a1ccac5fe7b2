"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon holds the words, and the stems with any ending, that toxic
documents use and clean ones do not, learned from labels.  Its trie is run together with Levenshtein automata: a
state is a set of trie nodes, each with the number of edits spent, so one pass
over a word finds the terms within reach.  States are built when first met and
then shared by all words.  A missing, extra or other letter is an edit, and so are
two swapped ones and a symbol that masks a letter.  Words that clean documents use
as often as toxic ones are no misspellings.

A hit counts by its surroundings.  In a window of words, quotation marks and
words of reporting speak for a quotation; words that address somebody speak for
abuse.  A logistic model turns the hits of a document into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.blocks import text_blocks
from opsframe.llm.labelled import labelled_sample
from opsframe.llm.wordhash import PLAIN, split_words
from opsframe.operators.joins import sized_join

# Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 20_000
# A term must occur with so many different neighbours in toxic documents, and so much likelier there than
# in clean ones.  Words of a text that was copied often keep their neighbours, so they count once.
MIN_TOXIC_USES = 3
MIN_TOXIC_SHARE = 0.004
MIN_RATIO = 20.0
# Lengths of stems, in characters.
STEM_CHARS = (3, 12)
# A longer stem, or a word, replaces a stem if it has this share of its uses.
SAME_USES = 0.9
# Whole words of at least so many bytes also match with one edit, and with two.
FUZZY_BYTES = (5, 9)
# Only terms with so many uses for each toxic document are looked for misspelled: rare ones resemble too many other words.
MIN_FUZZY_SHARE = 0.05
# Symbols that may mask a letter inside a word.
MASKS = b"@*$#!"
_MASKED = bytes(b if b in MASKS else PLAIN[b] for b in range(256))
WINDOW = 6
QUOTE_MARKS = ('"', "“", "”", "„", "«", "»")
REPORTING = frozenset("""said says wrote called calling quote quoted word term insult slur dit écrit appelé mot sagte
schrieb nannte wort dijo escribió llamó palabra""".split())
ADDRESSING = frozenset("you your you're u ur tu te toi vous votre du dich dir ihr euch tú usted vosotros eres".split())


def allowed_edits(term: bytes) -> int:
    """Edits within which a term matches; a stem only matches as it is."""
    return 0 if term.endswith(b"*") else sum(len(term) >= size for size in FUZZY_BYTES)


class LexiconAutomaton:
    """Looks up words in a lexicon, allowing edits in longer words; a term that ends in ``*`` is a stem.

    The terms in ``exact`` only match as they are.
    """

    def __init__(self, terms: list[bytes], exact: frozenset[bytes] = frozenset()):
        self.terms = terms
        self._edits = [0 if term in exact else allowed_edits(term) for term in terms]
        self._children: list[dict[int, int]] = [{}]
        self._word, self._stem = [-1], [-1]
        # Most edits that any term below a node allows.
        self._reach = [0]
        for number, term in enumerate(terms):
            node, edits = 0, self._edits[number]
            self._reach[0] = max(self._reach[0], edits)
            for byte in term.removesuffix(b"*"):
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    for values, empty in ((self._word, -1), (self._stem, -1), (self._reach, 0)):
                        values.append(empty)
                node = self._children[node][byte]
                self._reach[node] = max(self._reach[node], edits)
            (self._stem if term.endswith(b"*") else self._word)[node] = number
        self._moves: list[dict[int, int]] = []
        self._accepts: list[tuple[int, int] | None] = []
        # A member is a node, the edits so far, and the byte that must come next to complete a swap (or -1).
        self._members: list[frozenset[tuple[int, int, int]]] = []
        self._known: dict[frozenset[tuple[int, int, int]], int] = {}
        self._start = self._state({(0, 0, -1)})

    def _state(self, members: set[tuple[int, int, int]]) -> int:
        fewest: dict[tuple[int, int], int] = {}
        todo = list(members)
        while todo:
            node, edits, awaited = todo.pop()
            if edits > self._reach[node] and edits or fewest.get((node, awaited), edits + 1) <= edits:
                continue
            fewest[node, awaited] = edits
            if awaited < 0:
                # A term's byte may be missing from the word: step down the trie for an edit.
                todo += [(child, edits + 1, -1) for child in self._children[node].values()]
        key = frozenset((node, edits, awaited) for (node, awaited), edits in fewest.items())
        if key not in self._known:
            self._known[key] = len(self._members)
            self._members.append(key)
            self._moves.append({})
            ends = [(edits, self._word[node]) for node, edits, awaited in key
                    if awaited < 0 <= self._word[node] and edits <= self._edits[self._word[node]]]
            ends += [(0, self._stem[node]) for node, edits, awaited in key if awaited < 0 <= self._stem[node] and edits == 0]
            self._accepts.append(min(ends)[::-1] if ends else None)
        return self._known[key]

    def _step(self, state: int, byte: int) -> int:
        after = set()
        for node, edits, awaited in self._members[state]:
            if awaited >= 0:
                if byte == awaited:
                    after.add((node, edits, -1))
                continue
            if edits == 0 and self._stem[node] >= 0:
                after.add((node, 0, -1))  # any ending
            child = self._children[node].get(byte)
            if child is not None:
                after.add((child, edits, -1))
            if edits < self._reach[node]:
                after.add((node, edits + 1, -1))  # an extra byte in the word
                for first, other in self._children[node].items():
                    after.add((other, edits + 1, -1))
                    if byte in self._children[other]:
                        after.add((self._children[other][byte], edits + 1, first))
        self._moves[state][byte] = new = self._state(after) if after else -1
        return new

    def find(self, word: bytes) -> tuple[int, int] | None:
        """Number of the closest term and the edits to it, or None."""
        state, moves = self._start, self._moves
        for byte in word:
            state = moves[state].get(byte, -2) if state >= 0 else -1
            if state == -2:
                return self._find_slowly(word)
            if state == -1:
                return None
        return self._accepts[state]

    def _find_slowly(self, word: bytes) -> tuple[int, int] | None:
        state = self._start
        for byte in word:
            after = self._moves[state].get(byte)
            state = self._step(state, byte) if after is None else after
            if state == -1:
                return None
        return self._accepts[state]


def find_term(word: bytes, automaton: LexiconAutomaton, ordinary: frozenset[bytes] = frozenset()) -> tuple[int, int] | None:
    """Closest term to a word that may have masked letters, and the edits to it; else that of its parts between symbols."""
    word = word.strip(MASKS)
    hit = automaton.find(word)
    if hit and hit[1] and word in ordinary:
        hit = None
    if hit is None and not word.isalnum():
        parts = word.translate(PLAIN).split()
        hits = [find_term(part, automaton, ordinary) for part in parts] if len(parts) > 1 else []
        hit = min((hit for hit in hits if hit), key=lambda hit: (hit[1], hit[0]), default=None)
    return hit


def _features(texts: list[str | None], automaton: LexiconAutomaton, weights: np.ndarray, ordinary: frozenset[bytes]) -> np.ndarray:
    """Per text: strength of plain, quoted and addressed hits, strongest hit, and hits per word."""
    out = np.zeros((len(texts), 5))
    words = split_words(texts, _MASKED)
    distinct, at, code = np.unique(words.hashes, return_index=True, return_inverse=True)
    hits = [find_term(words.data[a:b], automaton, ordinary) for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
    found = np.flatnonzero(np.array([hit is not None for hit in hits], bool)[code]) if hits else ()
    offset = np.concatenate([[0], np.cumsum([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts])])
    for place in found:
        text = int(np.searchsorted(words.first, place, side="right")) - 1
        term, edits = hits[code[place]]
        strength = weights[term] * (0.8 if edits else 1.0)
        low, high = max(words.first[text], place - WINDOW), min(words.first[text + 1], place + WINDOW + 1)
        near = {words.data[a:b].strip(MASKS).decode("utf-8", "replace") for a, b in zip(words.starts[low:high], words.ends[low:high])}
        raw = (texts[text].encode("utf-8", "surrogatepass")[words.starts[low] - offset[text]:words.ends[high - 1] + 3 - offset[text]]
               .decode("utf-8", "ignore"))
        quoted = sum(raw.count(mark) for mark in QUOTE_MARKS) >= 2 or not REPORTING.isdisjoint(near)
        addressed = not ADDRESSING.isdisjoint(near)
        out[text, 2 if addressed else 1 if quoted else 0] += strength
        out[text, 3] = max(out[text, 3], strength * (0.5 if quoted and not addressed else 1.0))
        out[text, 4] += 1
    out[:, 4] /= np.maximum(1, np.diff(words.first))
    out[:, :3] = np.log1p(out[:, :3])
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


class ToxicityModel:
    """A lexicon with the strength of its terms, the weights of the logistic model, and ordinary words near terms."""

    def __init__(self, terms: list[bytes], strengths: np.ndarray, weights: np.ndarray | None = None,
                 exact: frozenset[bytes] = frozenset(), ordinary: frozenset[bytes] = frozenset()):
        self.automaton, self.strengths, self.weights, self.ordinary = LexiconAutomaton(terms, exact), strengths, weights, ordinary

    def features(self, texts: list[str | None]) -> np.ndarray:
        return _features(texts, self.automaton, self.strengths, self.ordinary)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.column_stack([self.features(texts), np.ones(len(texts))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every use of a word in a toxic document, as a hash of its neighbours, and clean documents per word."""
    clean: Counter = Counter()
    uses: set[tuple[bytes, int]] = set()
    for block in text_blocks(batches):
        words = split_words(block.column("text").to_pylist(), PLAIN)
        around = np.zeros(len(words.hashes), np.uint64)
        around[1:] = words.hashes[:-1]
        around[:-1] ^= words.hashes[1:] * np.uint64(3)
        for i, label in enumerate(block.column("label").to_pylist()):
            a, b = words.first[i:i + 2]
            own = words.data[words.starts[a]:words.ends[b - 1]].translate(None, b"\0").split() if b > a else []
            if label:
                uses.update(zip(own, around[a:b].view(np.int64).tolist()))
            else:
                clean.update(set(own))
    yield pa.RecordBatch.from_pydict({"word": pa.array([word for word, _ in uses], pa.binary()),
                                      "use": pa.array([use for _, use in uses], pa.int64()), "clean": pa.array([0] * len(uses), pa.int64())})
    yield pa.RecordBatch.from_pydict({"word": pa.array(list(clean), pa.binary()), "use": pa.nulls(len(clean), pa.int64()),
                                      "clean": pa.array(list(clean.values()), pa.int64())})


def _measure(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = model.features(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.FixedSizeListArray.from_arrays(
                pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.float64()))], ["label", "x"])
    return measure


def _near_terms(automaton: LexiconAutomaton) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words that are a few edits away from a term."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [automaton.find(word.encode()) for word in batch.column("word").to_pylist()]
            yield batch.filter(pa.array([hit is not None and hit[1] > 0 for hit in hits], pa.bool_()))
    return near


def choose_terms(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """From words and stems (with ``*``) with uses and ratio, the fewest that cover them all.

    The shortest stem wins, but is lengthened, up to a whole word, as long as
    that keeps nearly all its uses.
    """
    stems = {word for word in found if word.endswith("*")}
    chosen: dict[str, float] = {}
    for word in sorted(found, key=lambda w: (not w.endswith("*"), len(w), w)):
        text = word.removesuffix("*")
        if any(text[:n] + "*" in stems for n in range(STEM_CHARS[0], len(text) + (not word.endswith("*")))):
            continue
        term = word
        while True:
            text = term.removesuffix("*")
            longer = [w for w in found if w != term and w.startswith(text) and len(w) <= len(term) + 1
                      and found[w][0] >= SAME_USES * found[term][0]] if term.endswith("*") else []
            if not longer:
                break
            term = min(longer, key=lambda w: (w.endswith("*"), w))
        chosen[term] = found[term][1]
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Learn lexicon and model from ``labels`` (``doc_id``, ``toxic``) on at most ``max_rows`` documents.

    Without a toxic document the lexicon is empty and every score is low.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows).checkpoint()
    toxic = sample.where("label = 1").count()
    words = sample.mapInArrow(_count_words, "word binary, use bigint, clean bigint").groupBy("word").agg(
        F.count_distinct("use").alias("toxic"), F.sum("clean").alias("clean")).withColumn("word", F.col("word").cast("string"))
    lengths = F.sequence(F.lit(STEM_CHARS[0]), F.least(F.length("word"), F.lit(STEM_CHARS[1])))
    stems = words.where(F.length("word") >= STEM_CHARS[0]).select(
        F.explode(F.transform(lengths, lambda n: F.concat(F.substring("word", 1, n), F.lit("*")))).alias("word"), "toxic", "clean")
    used = words.unionByName(stems).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    ratio = ((F.col("toxic") + 0.1) / ((rows.toxic or 0) + 1)) / ((F.col("clean") + 0.1) / ((rows.clean or 0) + 1))
    found = used.withColumn("ratio", ratio).where(
        (F.col("toxic") >= max(MIN_TOXIC_USES, MIN_TOXIC_SHARE * toxic)) & (F.col("ratio") >= MIN_RATIO)
        & (F.length("word") >= 3)).orderBy("word").collect()
    terms = choose_terms({row.word: (row.toxic, row.ratio) for row in found})
    # The words behind a stem can be misspelled too.
    often = {row.word for row in found if row.toxic >= MIN_FUZZY_SHARE * toxic}
    terms |= {row.word: row.ratio for row in found if row.word in often - terms.keys() and allowed_edits(row.word.encode())}
    model = ToxicityModel([term.encode() for term in terms], np.log10([ratio for ratio in terms.values()]),
                          exact=frozenset(term.encode() for term in terms.keys() - often))
    # At most the words of the sample that resemble a term.
    model.ordinary = frozenset(row.word.encode() for row in words.where(ratio <= 1).select("word").mapInArrow(
        _near_terms(model.automaton), "word string").collect())
    rows = sample.mapInArrow(_measure(model), "label int, x array<double>").toArrow()
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, 5)
    model.weights = fit_logistic(x, rows.column("label").to_numpy()) if len(x) else np.array([0.0] * 5 + [-3.0])
    return model


def _score(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = shared.value.scores(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every document.

    ``docs`` needs a bigint ``doc_id`` and ``text``; other columns are ignored.
    A null or empty text has no hits and gets the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id bigint, score double, predicted int")


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that the model calls toxic."""
    rejected = score_toxicity(docs, model).where("predicted = 1").select("doc_id").distinct()
    return sized_join(docs, rejected, ["doc_id"], "left_anti").select(*docs.columns)
