"""Text of made-up pages with hidden, unclosed and odd elements."""

import time

import pytest

from requeue.llm import warc


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>t</title></head><p>a<!-- x --> b</p>c", "a b\nc"),
        ("a<script>x</script>b<SCRIPT>y</Script >c", "a b c"),
        ("a<script>b<style>c</style>d", "ab d"),
        ("a < b <p", "a < b <p"),
        ("", ""),
    ],
)
def test_visible_text(page, text):
    assert warc.plain_text(page) == text


@pytest.mark.parametrize("part", ["<script x ", "<!-- ", "<title ", "<title>", "<p ", "<style>"])
def test_unclosed_tags_take_linear_time(part):
    page, start = part * (1_000_000 // len(part)), time.process_time()
    warc.plain_text(page), warc.title_of(page)
    assert time.process_time() - start < 3
