"""Benchmark items that leaked into training text.

The test items are put into an inverted index with BM25 weights, scaled so
that an item scores 1 against itself.  Its postings are cut into blocks of
items, each with the largest weight of every term.  Every passage of every
document is a query.  As in block-max WAND, the sum of a block's largest
weights bounds all its items' scores: blocks below the threshold are skipped,
the others are scored in full.  All passages of a block of text are looked up
together.  Every item above the threshold is then checked word by word: both
its question (first line) and its answer (the rest) must occur in the document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.blocks import text_blocks
from opsframe.llm.wordhash import PLAIN, rolling_shingles, split_words
from opsframe.operators.joins import sized_join
from opsframe.session import storage_root

# One index holds at most so many items and bytes; more items take several passes, with the same weights.
INDEX_ITEMS = 5000
INDEX_BYTES = 16 << 20
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
LEAK_SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts`` and have ``counts`` members."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)


@dataclass
class ItemStatistics:
    """What BM25 needs to know of all items: their number and lengths, and how many of them have a term."""

    n_items: int
    mean_words: float
    most_words: int
    terms: np.ndarray
    found: np.ndarray


class ItemIndex:
    """BM25 postings of test items, with block maxima; ``known`` describes all items, of any index."""

    def __init__(self, item_ids: list[int], texts: list[str], shingle_size: int, known: ItemStatistics):
        self.item_ids, self.shingle_size = np.array(item_ids, np.int64), shingle_size
        words = split_words(texts, PLAIN)
        counts = np.diff(words.first)
        item = np.repeat(np.arange(len(texts)), counts)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        pair, tf = np.unique(term * len(texts) + item, return_counts=True)
        term, item = pair // len(texts), pair % len(texts)
        found = known.found[np.searchsorted(known.terms, self.terms)]
        idf = np.log1p((known.n_items - found + 0.5) / (found + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * counts[item] / known.mean_words))
        weight /= np.bincount(item, weight, len(texts))[item]
        self.item, self.weight = item, weight
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.n_blocks = -(-len(texts) // BLOCK_ITEMS)
        block_pair, at = np.unique(term * self.n_blocks + item // BLOCK_ITEMS, return_index=True)
        self.block, self.most = block_pair % self.n_blocks, np.maximum.reduceat(weight, at)
        self.block_first = np.searchsorted(block_pair // self.n_blocks, np.arange(len(self.terms) + 1))
        # A passage steps by the longest item and spans two steps, so every item fits into one.
        self.step = known.most_words
        rolled, whole = rolling_shingles(words, shingle_size)
        self.parts = []
        for i, text in enumerate(texts):
            a, b = words.first[i:i + 2]
            question = len(split_words([text.strip().partition("\n")[0]], PLAIN).hashes)
            place = np.flatnonzero(whole[a:b])
            size = min(shingle_size, b - a)
            asks, tells = place < question, place + size > question
            shingles = rolled[a:b][place]
            self.parts.append((size, shingles[asks] if asks.any() else shingles, shingles[tells] if tells.any() else shingles))

    def search(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, int, float]]:
        """``(text, item, best score)`` for every item that reaches ``threshold`` in a passage of a text."""
        words = split_words(texts, PLAIN)
        counts = np.diff(words.first)
        passages = np.maximum(1, -(-counts // self.step) - 1)
        first_passage = np.concatenate([[0], np.cumsum(passages)])
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words.hashes)
        text = np.repeat(np.arange(len(texts)), counts)[known]
        step = (known - words.first[text]) // self.step
        keys = [(first_passage[text] + at)[(at >= 0) & (at < passages[text])] * len(self.terms)
                + term[known][(at >= 0) & (at < passages[text])] for at in (step - 1, step)]
        pair = np.unique(np.concatenate(keys))
        passage, term = pair // len(self.terms), pair % len(self.terms)
        n = np.diff(self.block_first)[term]
        at = _spread(self.block_first[term], n)
        bound = np.bincount(np.repeat(passage, n) * self.n_blocks + self.block[at], self.most[at],
                            int(first_passage[-1]) * self.n_blocks).reshape(-1, self.n_blocks)
        live = bound >= threshold
        keep = live.any(axis=1)[passage]
        passage, term = passage[keep], term[keep]
        n = np.diff(self.first)[term]
        at, passage = _spread(self.first[term], n), np.repeat(passage, n)
        keep = live[passage, self.item[at] // BLOCK_ITEMS]
        scored, place = np.unique(passage[keep] * len(self.item_ids) + self.item[at[keep]], return_inverse=True)
        score = np.bincount(place, self.weight[at[keep]], len(scored))
        best: dict[tuple[int, int], float] = {}
        for i in np.flatnonzero(score >= threshold):
            passage_, item = divmod(int(scored[i]), len(self.item_ids))
            key = int(np.searchsorted(first_passage, passage_, side="right")) - 1, item
            best[key] = max(best.get(key, 0.0), float(score[i]))
        return ((text_, item, value) for (text_, item), value in best.items())

    def overlap(self, text: str, item: int) -> tuple[float, float]:
        """Shares of the item's question and answer shingles that occur in ``text``."""
        size, question, answer = self.parts[item]
        rolled, whole = rolling_shingles(split_words([text], PLAIN), size)
        return float(np.isin(question, rolled[whole]).mean()), float(np.isin(answer, rolled[whole]).mean())


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of every item, and a row without a term for its number of words."""
    for block in text_blocks(batches):
        words = split_words(block.column("text").to_pylist(), PLAIN)
        counts = np.diff(words.first)
        terms, term = np.unique(words.hashes, return_inverse=True)
        pair = np.unique(np.repeat(np.arange(len(counts)), counts) * max(1, len(terms)) + term)
        item, term = pair // max(1, len(terms)), pair % max(1, len(terms))
        part = block.column("part")
        yield pa.RecordBatch.from_arrays([part.take(pa.array(item)), pa.array(terms[term].view(np.int64)), pa.nulls(len(item), pa.int64())],
                                         ["part", "term", "words"])
        yield pa.RecordBatch.from_arrays([part, pa.nulls(len(counts), pa.int64()), pa.array(counts, pa.int64())], ["part", "term", "words"])


def _search(index: Broadcast, threshold: float, overlap: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        for block in text_blocks(batches):
            texts, ids, rows = block.column("text").to_pylist(), block.column("doc_id"), []
            for text, item, score in items.search(texts, threshold):
                question, answer = items.overlap(texts[text], item)
                if min(question, answer) >= overlap:
                    rows.append((ids[text].as_py(), int(items.item_ids[item]), score, question, answer))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], pa.int64() if i < 2 else pa.float64()) for i in range(5)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
               shingle_size: int = 5) -> DataFrame:
    """Every document with every test item that it contains.

    ``docs`` needs a bigint ``doc_id`` and ``text``, ``items`` a bigint
    ``item_id`` and ``text``; other columns are ignored.  ``threshold`` is the
    share of an item's own BM25 score that a passage must reach, ``overlap``
    the share of its ``shingle_size``-word shingles that must occur, for
    question and answer alike.  Case and ASCII punctuation do not count.  Items
    and documents without words match nothing.  The documents are not shuffled;
    a large set of items is indexed and searched in several passes, which all
    use the weights and the passage length of the whole set.
    """
    spark = docs.sparkSession
    storage_root(spark)
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    n_items, n_bytes = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(math.ceil(n_items / INDEX_ITEMS), math.ceil(n_bytes / INDEX_BYTES))
    found = spark.createDataFrame([], LEAK_SCHEMA)
    if not passes:
        return found
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).cast("int"))
    terms = items.select("part", "text").mapInArrow(_item_terms, "part int, term bigint, words bigint").checkpoint()
    sizes = terms.where("words > 0").agg(F.count(F.lit(1)).alias("n"), F.avg("words").alias("mean"), F.max("words").alias("most")).first()
    having = terms.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("found"), F.collect_set("part").alias("parts")).checkpoint()
    for number in range(passes):
        rows = items.where(F.col("part") == number).orderBy("item_id", "text").collect()
        rows = [row for row in rows if len(split_words([row.text], PLAIN).hashes)]
        if rows:
            # As many terms as this index has.
            own = having.where(F.array_contains("parts", number)).select("term", "found").toArrow()
            term = own.column("term").to_numpy().view(np.uint64)
            order = np.argsort(term)
            known = ItemStatistics(sizes.n, sizes.mean, sizes.most, term[order], own.column("found").to_numpy()[order])
            index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows], shingle_size, known))
            found = found.unionByName(docs.mapInArrow(_search(index, threshold, overlap), LEAK_SCHEMA))
    return found


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    storage_root(docs.sparkSession)
    return sized_join(docs, find_leaks(docs, items).select("doc_id").distinct(), ["doc_id"], "left_anti").select(*docs.columns)
