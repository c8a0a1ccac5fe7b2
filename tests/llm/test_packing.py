"""Packed sequences hold every token once and waste next to nothing."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from opsframe.llm import packing
from opsframe.llm.packing import WordEncoder, first_fit_decreasing, pack, pack_documents

SCHEMA = "doc_id long, text string, ids string, length int"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts():
    """Made-up texts with characters that tokenizers treat in special ways."""
    draw = random.Random(2)
    words = ["It's", "THE", "the,", "naïve", "été", "H̱", "İstanbul", "ΟΔΟΣ", "x<|endoftext|>y", "<|ENDOFTEXT|>",
             "12,5", "...", "日本語", "\x1c", " ", "　", "\x85", "&&&", "🙂👍🏽", "a'll", "́", "l'", "ﬁ"]
    texts = ["".join(w + draw.choice([" ", "\n", "\t ", "\r\n"]) for w in draw.choices(words, k=draw.randint(0, 60))) for _ in range(150)]
    return [*texts, "", " \n", None, "x" * 40_000, "word " * 9000]


def test_words_give_the_ids_of_whole_texts(tokenizer):
    whole, texts = Tokenizer.from_str(tokenizer), odd_texts()
    ids, ends = WordEncoder(tokenizer).encode(pa.array(texts))
    for text, own in zip(texts, np.split(ids, ends[:-1])):
        assert own.tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("limit", [10, 1000])
def test_words_are_encoded_once_until_too_many_are_known(tokenizer, monkeypatch, limit):
    monkeypatch.setattr(packing, "KNOWN_WORDS", limit)
    encoder, texts = WordEncoder(tokenizer), pa.array(["the cat  it's", "a dog, the cat", None, "nine more words make up this third text"])
    ids, ends = encoder.encode(texts)
    assert len(encoder.hashes) == 13 and (np.diff(encoder.hashes.astype(float)) > 0).all()
    learned = []
    monkeypatch.setattr(encoder, "_encode_words", lambda words, encode=encoder._encode_words: learned.extend(words) or encode(words))
    again, ends_again = encoder.encode(texts)
    assert (again == ids).all() and (ends_again == ends).all()
    assert len(learned) == (13 if limit == 10 else 0)


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = [random.Random(i).randint(1, 100) for i in range(500)]
    room, expected = [], []
    for item in sorted(range(500), key=lambda i: -lengths[i]):
        at = next((i for i, left in enumerate(room) if left >= lengths[item]), len(room))
        if at == len(room):
            room.append(100)
            expected.append([])
        room[at] -= lengths[item]
        expected[at].append(item)
    assert first_fit_decreasing(lengths, 100) == expected


@pytest.mark.parametrize("lengths", [[], [1], [64], [64] * 3, [40] * 50, [63, 1, 33, 33, 33], list(range(1, 65)) * 3])
def test_every_token_is_packed_once_and_gaps_are_small(lengths):
    sequences = pack(lengths, 64, least_piece=4)
    tokens = sorted((item, at) for s in sequences for item, start, n in s for at in range(start, start + n))
    assert tokens == [(item, at) for item, n in enumerate(lengths) for at in range(n)]
    for sequence in sequences:
        size = sum(n for _, _, n in sequence)
        assert 60 < size <= 64 or size & (size - 1) == 0


def test_documents_come_back_from_their_pieces(spark, tokenizer):
    rows = [(i, text, "clash", 1) for i, text in enumerate(odd_texts())]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, group_size=20_000).collect()
    whole, docs, sequences = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for r in packed:
        docs[r.doc_id].append((r.start, r.length, r.doc_tokens, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(docs) == len(rows)
    for doc_id, text, *_ in rows:
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(docs[doc_id])
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == expected
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))]
        assert {p[2] for p in pieces} == {len(expected)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert 2016 < end <= 2048 or end & (end - 1) == 0


def test_no_documents_no_pieces(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
