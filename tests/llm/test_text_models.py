"""Language, toxicity and quality models: exact small cases and accuracy on held-out rows."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from opsframe.llm.language_model import _Costs, byte_contexts, code_lengths, score_documents
from opsframe.llm.line_quality import LineModel, learn_quality, score_quality
from opsframe.llm.toxicity import LexiconAutomaton, find_term, learn_toxicity, score_toxicity
from opsframe.llm.wordhash import hash_order

FILLER = "the report says that our town has a new park and people walk there every day with their dogs".split()


def test_base_score_and_counts_match_hand_count(spark):
    rows = [(1, "a b A c"), (2, "a d"), (3, None), (4, " "), (5, "b zz")]
    learned = Counter("a b a c a d".split()) + Counter({"\n": 4})
    n, kinds = sum(learned.values()), len(learned)
    found = score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id < 5").collect()
    assert len(found) == len(rows)
    for row in found:
        tokens = (dict(rows)[row.doc_id] or "").lower().split() + ["\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(learned[t] > 0 for t in tokens), n)
        assert row.held_out == (row.doc_id == 5)
        assert row.base_score == pytest.approx(sum(math.log10((learned[t] + 0.5) / (n + 0.5 * (kinds + 1))) for t in tokens))
        assert -1000 < row.score < 0


def _byte_costs(learned, texts):
    """Cost of every text, coded byte by byte with all counts at hand."""
    seen = Counter(byte_contexts(np.frombuffer(b"".join(learned), np.uint8)).tolist())
    own = [byte_contexts(np.frombuffer(text, np.uint8)) for text in texts]
    packed = np.array(sorted(set(seen).union(*(x.tolist() for x in own))), np.uint64)
    pairs = np.zeros((256, 256), np.int64)
    for context, n in seen.items():
        pairs[context >> 8 & 255, context & 255] += n
    cost = code_lengths(packed, np.array([seen[x] for x in packed.tolist()]), pairs)
    return [cost[np.searchsorted(packed, x)] for x in own]


def test_word_probabilities_do_not_exceed_one():
    """All words of up to two letters, with the end mark, are disjoint outcomes after any text."""
    learned = [b"ab \n"] * 5 + [b"a ab \n"] * 3 + [b"ba \n", b"ab ba \n"]
    words = [bytes(w) + b" " for n in (1, 2) for w in itertools.product(b"abcd", repeat=n)] + [b"\n"]
    for before in (b"", b"a ", b"ab ", b"dd c "):
        ends = [b"" if w == b"\n" else b"\n" for w in words]
        costs = _byte_costs(learned, [before + w + end for w, end in zip(words, ends)])
        cost = {w: x[len(before):len(before + w)].sum() for w, x in zip(words, costs)}
        assert 0.5 < sum(10 ** c for c in cost.values()) <= 1 + 1e-9
        assert cost[b"ab "] > cost[b"dd "] and (before or cost[b"ab "] > cost[b"ba "] > cost[b"dd "])


def test_scores_depend_on_the_words_before(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(FILLER, 2) for w in FILLER}

    def walk(n):  # made-up text in which every word has two successors
        words = [rng.choice(FILLER)]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return words
    rows = [(i, " ".join(walk(60))) for i in range(200)]
    real = [walk(60) for _ in range(20)]
    rows += [(1000 + i, " ".join(words)) for i, words in enumerate(real)]
    rows += [(2000 + i, " ".join(rng.sample(words, 60))) for i, words in enumerate(real)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id < 1000").collect()}
    for i in range(20):
        assert found[1000 + i].base_score == pytest.approx(found[2000 + i].base_score)
        assert found[1000 + i].score > found[2000 + i].score + 10


@pytest.mark.parametrize("learned", [["", "aa bb"], ["aa"], ["aa bb", "aa bb aa", "bb"]])
def test_all_texts_together_have_a_probability_of_at_most_one(spark, learned):
    texts = learned * 50 + [" ".join(w) for n in range(5) for w in itertools.product(["aa", "bb", "a"], repeat=n)]
    rows = list(enumerate(texts))
    found = score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), f"doc_id < {50 * len(learned)}").collect()
    score = {texts[r.doc_id]: r.score for r in found}
    assert 0.5 < sum(10 ** x for x in score.values()) <= 1 + 1e-6


def test_scores_match_a_count_in_one_piece(spark):
    rows = [(1, "one two"), (2, "one three two"), (3, ""), (4, "two  one\nthree"), (5, "four one")]
    texts = {i: b"".join(w.encode() + b" " for w in text.split()) + b"\n" for i, text in rows}
    held = "doc_id = 3"  # with only an empty text to learn from, no run of words is known
    found = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), held).collect()}
    costs = _byte_costs([texts[3]], texts.values())
    assert found == pytest.approx({i: x.sum() for i, x in zip(texts, costs)}, rel=1e-5)


def test_costs_of_contexts_that_share_slots():
    contexts = np.random.default_rng(1).permutation(1 << 16)[:50_000].astype(np.uint64) << np.uint64(24)
    costs = -np.arange(50_000, dtype=np.float32)
    again = np.random.default_rng(2).integers(0, 50_000, 200_000)
    assert (_Costs(contexts, costs).of(contexts[again]) == costs[again]).all()


@pytest.mark.parametrize("spread", [0, 50])
def test_order_of_hashes_that_differ_in_any_bit(spread):
    hashes = np.random.default_rng(3).integers(0, 1000, 5000).astype(np.uint64) << np.uint64(spread)
    assert (hashes[hash_order(hashes)] == np.sort(hashes)).all()
    assert len(hash_order(hashes[:0])) == 0


def _distance(a, b):
    """Fewest missing, extra, other or swapped letters; swapped ones are not edited again."""
    far = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            far[i][j] = min(far[i - 1][j] + 1, far[i][j - 1] + 1, far[i - 1][j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                far[i][j] = min(far[i][j], far[i - 2][j - 2] + 1)
    return far[-1][-1]


def test_automaton_agrees_with_edit_distance():
    rng = random.Random(1)
    terms = sorted({bytes(rng.choices(b"abcde", k=rng.randint(3, 11))) for _ in range(40)})
    automaton = LexiconAutomaton(terms)
    edits = set()
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word))
            word[at:at + 2] = rng.choice([word[at:at + 2][::-1], word[at:at + 1], rng.choices(b"abcde", k=2), word[at:at + 2] + [97]])
        word = bytes(word)
        best = min((far for t in terms if (far := _distance(word, t)) <= (len(t) >= 5) + (len(t) >= 9)), default=None)
        found = automaton.find(word)
        assert (found and found[1]) == best
        assert found is None or best == _distance(word, terms[found[0]])
        edits.add(best)
    assert edits == {None, 0, 1, 2}


def test_masked_letters_and_ordinary_words():
    automaton = LexiconAutomaton([b"grob*", b"grobbler"])  # insults invented for this test
    assert find_term(b"gr@bbler", automaton) == find_term(b"*gorbbler*", automaton) == (1, 1)
    assert find_term(b"tea*grobbler", automaton) == (0, 0)
    assert find_term(b"gobbler", automaton) == (1, 1)
    assert find_term(b"gobbler", automaton, frozenset([b"gobbler"])) is find_term(b"***", automaton) is None


def _labelled(spark, mark):
    """Made-up documents; ``mark`` changes the words of every third one."""
    rng = random.Random(2)
    rows = [(i, mark(rng, rng.choices(FILLER, k=40)) if i % 3 == 0 else " ".join(rng.choices(FILLER, k=40)), int(i % 3 == 0))
            for i in range(300)]
    odd = [(1000, None, None), (1001, "", None), (1002, "word " * 30000, None)]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, label int")
    return table.select("doc_id", "text"), table.select("doc_id", "label").where("doc_id < 200"), {r[0]: r[2] for r in rows[200:]}


def test_toxicity_finds_misspelled_terms_in_held_out_rows(spark):
    def insult(rng, words):  # the insults are invented for this test
        for at in rng.sample(range(40), 4):
            words[at] = "you " + rng.choice(["grobbler", "snivelwit", "Grobbler!"])
        return " ".join(words)
    docs, labels, truth = _labelled(spark, insult)
    model = learn_toxicity(docs, labels.withColumnRenamed("label", "toxic"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(found) == 303 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert {doc: found[doc].predicted for doc in truth} == truth
    assert not any(found[doc].predicted for doc in (1000, 1001, 1002))
    assert model.scores(["what a day, you grobblr, you snivelwitt, you groobbler"])[0] > 0.5
    assert model.scores(["what a day, you gorbbler, you sn*velw*t, you gr@bbler"])[0] > 0.5


def test_quality_separates_held_out_rows(spark):
    docs, labels, truth = _labelled(spark, lambda rng, words: "\n".join(f"## {w} | $$ {rng.randint(0, 9)}" for w in words))
    labels = labels.selectExpr("doc_id", "1 - label as quality")
    found = {r.doc_id: r for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert len(found) == 303
    assert {doc: 1 - found[doc].predicted for doc in truth} == truth
    assert found[1000].score == found[1001].score == 0


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    x, first = rng.normal(size=(7, 3)), np.array([0, 4, 4, 7])
    model = LineModel(rng.normal(size=4), rng.normal(size=(2, 2)))
    found = model.good(x, first)
    for a, b in ((0, 4), (4, 7)):
        emit, total, good = x[a:b] @ model.weights[:-1] + model.weights[-1], 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            value = math.exp(emit @ labels + sum(model.moves[i, j] for i, j in itertools.pairwise(labels)))
            total += value
            good += value * np.array(labels)
        assert found[a:b] == pytest.approx(good / total)


def test_models_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert score_documents(docs, "true").count() == 0
    assert score_toxicity(docs, learn_toxicity(docs, labels)).count() == 0
    assert score_quality(docs, learn_quality(docs, labels)).count() == 0
