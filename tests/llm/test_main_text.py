"""The main text of pages with common layouts. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from cellscope.llm.main_text import main_text

LONG = "A long sentence, with commas, about one thing or another; and then some more of it. " * 4
BODY = "".join(f"<p>{i} {LONG}</p>" for i in range(6))
AD = '<div class="ad">Buy this now.</div>'


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap"><article>', "</article></div>"),
    ('<div class="has-sidebar"><div>', "</div></div>"),
    ("<form><div>", "</div></form>"),
])
def test_wrappers_keep_their_article(start, end):
    lines = main_text(f"<body><nav>Home</nav>{start}{BODY}{AD}{end}<footer>Imprint.</footer></body>").split("\n")
    assert lines == [f"{i} {LONG}".strip() for i in range(6)]


def test_title_and_short_sections_stay():
    page = f"<body>{AD}<article><h1>Title</h1><p>Intro</p><div>{BODY * 4}</div><div><p>End. {LONG}</p></div></article></body>"
    lines = main_text(page).split("\n")
    assert lines[:2] == ["Title", "Intro"] and lines[-1] == f"End. {LONG}".strip() and len(lines) == 27


def test_sections_without_an_article_all_stay():
    lines = main_text(f"<body><div><div>{BODY * 4}</div><div><p>End. {LONG}</p></div></div></body>").split("\n")
    assert len(lines) == 25


def test_title_beside_the_article_stays():
    page = f"<body><h2>Site</h2><main><h1>Title</h1><article>{BODY}</article><h2>More</h2><article><h3>Other</h3></article></main></body>"
    lines = main_text(page).split("\n")
    assert lines[0] == "Title" and lines[-1] == f"5 {LONG}".strip() and len(lines) == 7


@pytest.mark.parametrize("name", ["share", "social", "section widget"])
def test_prose_in_oddly_named_sections_stays(name):
    buttons = '<div class="share"><span>Share</span> <span>Like</span></div>'
    page = f'<body><article>{BODY}{buttons}<section class="{name}"><p>Why we share. {LONG}</p></section>{AD}</article></body>'
    lines = main_text(page).split("\n")
    assert lines == [*(f"{i} {LONG}".strip() for i in range(6)), f"Why we share. {LONG}".strip()]
