"""Main text of pages whose markup misleads; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from heatwise.llm.html_text import main_text

BODY = "The harbour wall was rebuilt over two winters and opened again in spring. " * 4
ARTICLE = f"<h1>Harbour wall</h1><p>{BODY}</p>"
TEXT = f"Harbour wall\n\n{BODY.strip()}"


def page(body: str) -> str:
    return f"<html><body><nav><a href='/'>Home</a></nav>{body}<footer>Imprint</footer></body></html>"


@pytest.mark.parametrize("body", [
    f'<div class="post category-search tag-social">{ARTICLE}</div><div class="box">Short note.</div>',
    f'<div class="social-feed">{ARTICLE}</div><div class="box">Short note.</div>',
    f'<article><p class="advert">Buy sails.</p>{ARTICLE}</article>',
    f'<article><p class="advert">Buy sails.{ARTICLE}</article>',
    f'<article>{ARTICLE}<span class="cookie-notice">We use <span>cookies</span>.</span></article>',
    f'<article>{ARTICLE}<a class="promo" href="/x"><h3>More</h3><p>Read on.</p></a></article>',
    f'<article>{ARTICLE}<ol class="commentlist"><li>First!</ol></article>',
    f'<article>{ARTICLE}<ul><li class="comment">First!<li class="comment">Second!</ul></article>',
    f'<main><article class="post">{ARTICLE}</article><article class="post"><h2>Other</h2><p>{BODY * 2}</p></article></main>',
], ids=["topics", "misleading name", "advert", "open advert", "phrase", "card", "comment list", "open comments", "other stories"])
def test_only_the_article_is_returned(body):
    assert main_text(page(body), []) == TEXT


def test_text_after_a_hidden_block_stays():
    body = f'<article><h1>Harbour wall</h1><p>Opened <span class="ad">now</span> in spring.</p><p class="share">Tell friends</p><p>{BODY}</p></article>'
    assert main_text(page(body), []) == f"Harbour wall\n\nOpened in spring.\n\n{BODY.strip()}"


def test_pages_without_text():
    assert [main_text(p, []) for p in ("", "<div>", "<p class='ad'>Buy", "<article></article>")] == [""] * 4
