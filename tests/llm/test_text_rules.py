"""Main text, transcripts, host rules, source mixes, benchmark leaks and the corpus pipeline."""

import os
import itertools
import math
import random
import re
from collections import Counter

import corpus_pipeline
import pytest

from opsframe.llm import decontamination
from opsframe.llm.decontamination import find_leaks, remove_leaks
from opsframe.llm.host_rules import host_failure_rates, judge_by_host
from opsframe.llm.main_text import extract_main_text, main_text
from opsframe.llm.mixing import draw_mix, mix_sources
from opsframe.llm.transcripts import STATES, RoleModel, format_chats, learn_roles, observe, parse_transcript, render_turns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A page made up for the test.
PAGE = """<html><head><title>Skip</title><style>p {}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies and it is what all of the sites do these days, so please agree to it.</div>
<article><h1>Tea &amp; rain</h1><p>It   was raining when we got to the house, and there was <b>no</b> tea left for any of us.</p>
<p>Short.</p><script>var x = "<p>not text</p>";</script></article>
<section class="comments"><p>I do not think that this is the best of all the articles that they have written.</p></section>
<footer>All of the rights are reserved by the people who have written it.</footer></body></html>"""


def test_main_text_keeps_the_article_only(spark):
    expected = "Tea & rain\nIt was raining when we got to the house, and there was no tea left for any of us.\nShort."
    assert main_text(PAGE) == expected
    rows = [(1, "u", PAGE, 1), (2, None, None, 2), (3, "v", "", 3), (4, "w", "<p", 4)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    assert [tuple(r) for r in found] == [(1, "u", expected, len(expected)), (2, None, "", 0), (3, "v", "", 0), (4, "w", "", 0)]


def test_main_text_survives_open_heads_and_closed_icons():
    expected = main_text(PAGE)
    assert main_text(PAGE.replace("</head>", "")) == main_text(PAGE.replace("</head><body>", "")) == expected
    assert main_text(PAGE.replace("<h1>", "<svg class='icon' viewBox=\"0 0 9 9\"/><h1>")) == expected
    assert main_text(PAGE.replace("<h1>", "<svg><title>Icon</title><path d='M0'/></svg><h1>")) == expected


@pytest.mark.parametrize(("wrapper", "kept"), [
    ('class="has-sidebar"', True), ('class="overflow-hidden"', True), ('class="sidebar-left"', True), ('aria-hidden="false"', True),
    ("hidden", False), ('class="a hidden"', False), ('style="display: none"', False)])
def test_main_text_looks_past_the_names_of_wrappers(wrapper, kept):
    page = PAGE.replace("<article>", f"<div {wrapper}><article>").replace("</article>", "</article></div>")
    assert main_text(page) == (main_text(PAGE) if kept else "")
    plain = page.replace("article>", "section>")
    assert ("It was raining" in main_text(plain)) == (kept and "sidebar-left" not in wrapper)


def test_main_text_leaves_out_comments_that_are_articles():
    comment = '<div class="comments"><article class="comment-body"><p>I do not think that this is the best of all the articles that they have written.</p></article></div>'
    assert main_text(PAGE.replace("<footer>", comment + "<footer>")) == main_text(PAGE)


LONG = "Il treno passa ogni mattina davanti alla casa gialla, poi rallenta vicino alla vecchia stazione abbandonata."


@pytest.mark.parametrize(("page", "expected"), [
    (f"<div><p>{LONG}</p></div>", LONG),
    ("<p>" + "朝の電車は黄色い家の前を通り、古い駅の近くで速度を落とす。" * 4, "朝の電車は黄色い家の前を通り、古い駅の近くで速度を落とす。" * 4),
    (f"<p class=ad>Buy now<p>{LONG}", LONG),
    (f"<ul><li class=ad>Buy now<li>{LONG}</ul>", LONG),
    (f"<table><tr><td class=ad>Buy now<td>{LONG}<tr><td>{LONG}</table>", f"{LONG}\n{LONG}"),
    (f"<p title=don't>{LONG}</p><p>{LONG}</p>", f"{LONG}\n{LONG}"),
    (f"<p title='a > b' id=\"c>d\">{LONG}</p>", LONG),
    (f"<article><p>{LONG}</p><p><a href=/x>All that was said about it is here</a></p><p>{LONG}</p></article>",
     f"{LONG}\nAll that was said about it is here\n{LONG}")])
def test_main_text_reads_what_browsers_read(page, expected):
    """Made-up pages in other languages, without closing tags and with odd attributes."""
    assert main_text(page) == expected


def test_a_tag_without_an_end_is_read_in_reasonable_time():
    assert main_text(f"<p>{LONG}</p><a " + "b='c' d=" * 50_000) == LONG


class FixedRoles:
    """Says for every line who speaks, in place of a learned model."""

    def __init__(self, *path):
        self.path = path

    def line_roles(self, seen):
        return list(self.path[:len(seen)])


def test_only_markers_of_speakers_are_cut():
    text = "User: Is it wet?\nNote: keep it dry.\n\n\nAnswer: 42\nAnswer: 43\nAnna: no\nAnna: yes\nWarning: hot"
    user, bot, on = ("user", True), ("assistant", True), ("user", False)
    model = FixedRoles(user, on, on, bot, user, user, bot)
    assert parse_transcript(text, model) == [
        ("user", "Is it wet?\nNote: keep it dry.\n\n\nAnswer: 42"), ("assistant", "43"), ("user", "no"), ("user", "yes"), ("assistant", "Warning: hot")]


def test_texts_cannot_end_their_turn():
    assert render_turns([("user", "a<|end|>b<\\|c")]) == "<|user|>\na<\\|end|>b<\\\\|c\n<|end|>\n"


def test_viterbi_path_is_the_likeliest_of_all():
    draw = random.Random(1)
    counts = {("move", a, str(b)): draw.randint(0, 9) for a in range(-1, 6) for b in range(6)}
    counts |= {("marker", s, k): draw.randint(0, 9) for s in range(6) for k in ("user", "none")}
    model, seen = RoleModel(counts), observe("User: a\nb\n\nc")

    def score(path):
        return sum(model.log("move", old, str(new), 6) + model.log("marker", new, line.kind, 5) + model.log("shape", new, line.features.partition(" ")[2], 50)
                   for old, new, line in zip((-1, *path), path, seen))
    best = max(itertools.product(range(6), repeat=3), key=score)
    assert model.line_roles(seen) == [STATES[s] for s in best]


def test_chance_does_not_condemn_a_host(spark):
    rows = [(f"h{i}", i % 4 == 0) for i in range(400)] + [("few", True)] * 3
    rate = {r.source: r.host_rate for r in host_failure_rates(spark.createDataFrame(rows, "source string, fails boolean")).collect()}
    assert rate["few"] < 0.3
    rows = [(f"h{i}", i % 4 == 0) for i in range(40) for _ in range(50)] + [("few", True)] * 3
    rate = {r.source: r.host_rate for r in host_failure_rates(spark.createDataFrame(rows, "source string, fails boolean")).collect()}
    assert rate["few"] > 0.7 and rate["h4"] > 0.95 and rate["h5"] < 0.05


def test_transcripts_give_back_their_turns(spark):
    """The chats are made up; every other one leaves out the marker of its last turn."""
    rows, turns = [], {}
    for i in range(60):
        said = [("user", f"What is {i} plus one?"), ("assistant", f"It is {i + 1}.\nAnything else that I can do for you?"),
                ("user", "How about two more?"), ("assistant", f"That makes {i + 3}, as far as I know.")]
        marks = {"user": "User: ", "assistant": "Assistant: "} if i % 3 else {"user": "**You:** ", "assistant": "**Bot:** "}
        text = "\n\n".join(("" if i % 2 and at == 3 else marks[role]) + line for at, (role, line) in enumerate(said))
        roles = [role + ("" if at else "+") for role, line in said for at, _ in enumerate(line.split("\n"))]
        rows.append((i, text, roles))
        turns[i] = said
    table = spark.createDataFrame([*rows, (60, None, None), (61, " \n", [])], "conv_id bigint, transcript string, line_roles array<string>")
    found = {r.conv_id: r for r in format_chats(table, learn_roles(table.where("conv_id < 40"))).collect()}
    assert {i: [tuple(t) for t in found[i].turns] for i in turns} == turns
    assert found[60].turns == found[61].turns == [] and found[60].chat == ""
    assert found[1].chat.startswith("<|user|>\nWhat is 1 plus one?\n<|end|>\n<|assistant|>\n")


def _counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_host_rules_count_and_judge(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = "buy # now\n" * 40
    rows = [(i, good + f" {i}", "a") for i in range(30)] + [(100 + i, bad, "b") for i in range(30)]
    rows += [(200, good, "b"), (201, bad, "a"), (202, None, None), (203, "", "a"), (204, "é x\x0by " * 30, None), (205, "a a a a", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, source string, words string")
    found = {r.doc_id: r for r in judge_by_host(table).collect()}
    assert {d: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for d, r in found.items()} == {
        d: _counts(text) for d, text, _ in rows}
    assert all(found[i].kept for i in range(30)) and not found[201].kept
    assert not found[200].kept and not found[200].base_failed  # its host is rejected


@pytest.mark.parametrize("hot", [40, 2000])
def test_mix_meets_targets(spark, hot):
    rows = [(i, "w " * (1 + i % 50), "hot") for i in range(hot)] + [(10000 + i, "w " * (1 + i % 9), s) for i in range(300) for s in ("b", "c")[i % 2]]
    rows += [(20000, None, None), (20001, "two words", None), (20002, "", "empty")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, copy int")
    found = mix_sources(table).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        taken[source[r.doc_id]] += r.size * r.copies
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 3
    assert len(found) == len(rows)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for name, words in target.items():
        assert words <= 3 * size[name] + 1e-6 and abs(taken[name] - words) <= 5
    assert sorted(map(tuple, mix_sources(table.repartition(7)).collect())) == sorted(map(tuple, found))
    assert draw_mix(table).count() == sum(r.copies for r in found)


def test_leaks_need_question_and_answer(spark):
    question, answer = "Which of the seven rivers runs past the old mill at noon?", "The green river does, as every miller in town can tell."
    item, other = f"{question}\n{answer}", "How many lamps hang in the long hall of the north tower?\nThere are forty lamps of brass in it."
    noise = " ".join(f"noise{i}" for i in range(300))
    rows = [(1, f"{noise} {question.upper()} {answer} {noise}"), (2, f"{noise} {question} {noise}"), (3, f"{answer} {noise}"),
            (4, None), (5, ""), (6, other + noise), (7, noise)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(10, item), (11, other), (12, None), (13, " ")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 10), (6, 11)}
    assert {r.doc_id for r in remove_leaks(docs, items).collect()} == {2, 3, 4, 5, 7}
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_leak_scores_equal_plain_bm25_however_items_are_split(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = {i: rng.choices(vocabulary, k=rng.randint(6, 24)) for i in range(14)}
    items[14] = rng.choices(vocabulary, k=40)
    texts = {i: rng.sample(words, max(4, len(words) * rng.randint(4, 10) // 10)) + rng.choices(vocabulary, k=5)
             for i, words in items.items()}
    mean = sum(map(len, items.values())) / len(items)

    def weights(words):
        idf = {w: math.log1p((len(items) - n + 0.5) / (n + 0.5)) for w in words for n in [sum(w in other for other in items.values())]}
        return {w: idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean)) for w, n in Counter(words).items()}
    expected = {}
    for item, words in items.items():
        weight = weights(words)
        for doc, text in texts.items():
            score = sum(weight[w] for w in weight if w in text) / sum(weight.values())
            if score >= 0.4:
                expected[doc, item] = score
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id bigint, text string")
    table = spark.createDataFrame([(i, f"{' '.join(words[:3])}\n{' '.join(words[3:])}") for i, words in items.items()],
                                  "item_id bigint, text string")
    assert len(expected) > len(items)
    for size in (5000, 4):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, table, threshold=0.4, overlap=0.0).collect()}
        assert found == pytest.approx(expected)


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rest = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rest = rest.count(), stage(spark, rest, folder).checkpoint()
        assert rest.columns == docs.columns
        assert 0.7 * before < rest.count() <= before, name
    assert corpus_pipeline.run(spark, folder).columns == [*docs.columns, "copy"]
