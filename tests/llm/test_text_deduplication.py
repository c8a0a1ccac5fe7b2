"""Near-duplicate groups and repeated passages against brute force on small rows."""

import hashlib
import random
import re

import pytest

from opsframe.llm import repeated_passages
from opsframe.llm.bwt import shared_prefixes
from opsframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from opsframe.llm.repeated_passages import digest_repeats, drop_repeated_passages

SCHEMA = "doc_id bigint, text string, component string, parts string"
WORDS = [f"w{i}" for i in range(400)]


def _rows():
    """Made-up texts: random ones, exact copies, chains of near copies, shared passages and odd rows."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(60, 120))) for _ in range(12)]
    for base in texts[:3]:
        words = base.split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    passage = "a passage that several of the texts have in common, é included, with over fifty bytes"
    texts += [f"{rng.random()} {passage} {rng.random()}" for _ in range(4)] + [passage * 3, "x" * 130, "X" * 130]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", None, "one", "one two", "ONE\ttwo", "one two three"]
    rng.shuffle(texts)
    return [(7 * i, text, "own", None) for i, text in enumerate(texts)]


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent):
    rows = _rows()
    sets = {doc: _shingles(text, size) for doc, text, *_ in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = near_duplicate_groups(docs, size, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}
    kept = drop_near_duplicates(docs, size, percent / 100)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_groups_larger_than_one_part_stay_whole(spark, monkeypatch):
    monkeypatch.setattr("opsframe.llm.near_duplicates.PART_SIZE", 10)
    words = WORDS[:200]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1:]])) for i in range(60)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {0}


def _without_repeats(rows, length=50):
    first, result = {}, {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], doc) != doc:
                gone[i:i + length] = [True] * length
        runs = sum(x and not y for x, y in zip(gone, [False, *gone]))
        left = bytes(b for b, x in zip(data, gone) if not x)
        result[doc] = len(data), sum(gone), runs, hashlib.sha256(left).hexdigest()
    return result


def test_repeated_passages_match_brute_force(spark):
    rows = _rows()
    found = digest_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _without_repeats(rows)


def test_frequent_line_with_varied_surroundings_stays_in_bounded_batches(spark, monkeypatch):
    rng = random.Random(8)
    line = "this made-up line stands in every one of the texts, whatever is around it"
    rows = [(i, f"{rng.random()} {rng.random()} {line} {rng.random()} {rng.random()}", "own", None) for i in range(500)]
    compare = repeated_passages._repeats

    def compare_few(group):
        n_bytes = sum(map(len, group.column("snippet").to_pylist()))
        if n_bytes > 20_000:
            raise MemoryError(f"{n_bytes} bytes in one batch")
        return compare(group)
    monkeypatch.setattr(repeated_passages, "_repeats", compare_few)
    monkeypatch.setattr(repeated_passages, "BYTES_PER_PART", 5_000)
    found = digest_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _without_repeats(rows)


@pytest.mark.parametrize("task_bytes", [2_000, 20_000])
def test_snippets_of_a_frequent_line_are_dealt_over_tasks(spark, monkeypatch, task_bytes):
    rng = random.Random(9)
    line = "this made-up line stands in every one of the texts, whatever is around it"
    rows = [(i, f"{rng.random()} {line} {rng.randrange(5)} and then {line}", "own", None) for i in range(300)]
    monkeypatch.setattr(repeated_passages, "BYTES_PER_TASK", task_bytes)
    found = digest_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _without_repeats(rows)


def test_texts_that_share_only_phrases_are_not_compared(spark, monkeypatch):
    rng = random.Random(10)
    rows = [(i, " ".join(f"{rng.random()} made-up word" for _ in range(5)), "own", None) for i in range(200)]

    def compare(group):
        raise AssertionError(f"{group.num_rows} snippets compared")
    monkeypatch.setattr(repeated_passages, "_repeats", compare)
    found = digest_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _without_repeats(rows)


def test_documents_that_only_repeat_are_dropped(spark):
    rows = [(1, "a text with enough bytes to be seen as a passage of its own", "x"), (3, None, "y"), (4, "", None)]
    rows.append((2, rows[0][1], "z"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    assert sorted(drop_repeated_passages(docs).collect()) == sorted(docs.where("doc_id <> 2").collect())


def test_merged_transforms_find_all_shared_prefixes():
    rng = random.Random(3)
    for _ in range(200):
        strings = [bytes(rng.choices(b"ab\xc3", k=rng.randint(0, 20))) for _ in range(rng.randint(1, 12))]
        depth, expected, found = rng.randint(1, 7), {}, {}
        for i, string in enumerate(strings):
            for at in range(len(string) - depth + 1):
                expected.setdefault(string[at:at + depth], set()).add((i, at))
        for string, at, group in zip(*(x.tolist() for x in shared_prefixes(strings, depth))):
            found.setdefault(group, set()).add((string, at))
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
