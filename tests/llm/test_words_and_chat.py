"""Words, shingles, chat escapes and page texts against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellscope.llm.chat import CONTROL, END, TEXT, TURN, conversation_digests, escape, examples, format_conversations, turns_of, unescape
from cellscope.llm.main_text import extract_main_text, main_text
from cellscope.llm.quality import MEASURES, measure
from cellscope.llm.words import shingle_sets, text_bytes, word_spans

WORD = re.compile("[^\x20\x09-\x0D]+")
words = st.lists(st.sampled_from(["a", "B", "é", " x", "#1", "\n", "\n", " ", "the end", "\t"]), max_size=40).map(" ".join)


@given(st.lists(st.one_of(st.none(), words, st.text(max_size=20)), min_size=1, max_size=6))
@settings(max_examples=150, deadline=None)
def test_words_of_a_batch_are_those_of_each_text(texts):
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends, first = word_spans(data, offsets)
    raw = data.tobytes()
    found = [raw[a:b].decode() for a, b in zip(starts, ends)]
    assert [found[a:b] for a, b in zip(first[:-1], first[1:])] == [WORD.findall(t or "") for t in texts]


@given(st.lists(words, min_size=2, max_size=5))
@settings(max_examples=100, deadline=None)
def test_shingle_sets_overlap_as_the_words_do(texts):
    def plain(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = shingle_sets(pa.array(texts))
    for a, x in zip(sets, texts):
        for b, y in zip(sets, texts):
            assert len(np.intersect1d(a, b)) == len(plain(x) & plain(y))


@given(st.lists(st.one_of(st.none(), words), min_size=1, max_size=5))
@settings(max_examples=150, deadline=None)
def test_quality_measures(texts):
    found = dict(zip(MEASURES, measure(pa.array(texts, pa.string()))))
    for i, text in enumerate(texts):
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[m][i] for m in MEASURES[:5]) == want


# Made up: texts that hold the control strings of chat templates.
control = st.lists(st.sampled_from(["<", "[", "\\", "/s>", "s>", "</s>", "[INST]", "/INST]", "<<SYS>>", TURN, TEXT, END, "|", "x"]), max_size=12).map("".join)


@given(control)
def test_escaped_texts_hold_no_control_string_and_come_back(text):
    assert not re.search(rf"[<\[](?:{CONTROL})", escape(text))
    assert unescape(escape(text)) == text


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", ""]), control), min_size=1, max_size=6))
def test_each_reply_is_trained_on_once(turns):
    made = examples(turns)
    assert turns_of(made[-1][0]) == turns
    assert [unescape(t[a:b]) for t, a, b in made if b] == [said for role, said in turns if role == "assistant"]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, None, None, "x"), (2, 0, "user", "only")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (3, 2), None: (1, 0), 2: (1, 0)}
    assert format_conversations(table.limit(0)).count() == 0


# Made up: a page with everything that can surround an article.
PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice">We use cookies.</div>
<main><article><header><h1>The &amp; title</h1></header><p>First <b>bold</b>   text, with enough words to be content, and commas.
<p>Second paragraph&nbsp;of the article, which is also long enough, one would think.<div class="ad">Buy now, buy this, buy that.</div>
<p>Short.</p></article><section id="comments"><p>I think, as a reader, that this is a great, great article.</p></section></main>
<aside>More</aside><form><p>Sign up, please, now.</p></form><footer><p>Imprint, terms, privacy.</p></footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article():
    assert main_text(PAGE).split("\n") == [
        "The & title",
        "First bold text, with enough words to be content, and commas.",
        "Second paragraph of the article, which is also long enough, one would think.",
        "Short.",
    ]
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


def test_main_text_of_odd_rows(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert sorted(len(r.text) for r in found) == [0] + [len(main_text(PAGE))] * 2
    assert extract_main_text(pages.limit(0)).count() == 0
