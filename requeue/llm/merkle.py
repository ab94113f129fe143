"""Fingerprints of texts that are hash trees over their paragraphs and sections.

A text is cut into paragraphs at line ends and punctuation, or after some forty
characters where there is none. Where a section of paragraphs ends depends on the
hashes of the paragraphs alone, so an insertion changes the section around it and leaves
all others as they were. A fingerprint begins with the root of the tree, which is equal
for equal texts only; the branches after it tell how much two texts have in common, and
which sections differ. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARAGRAPH = r"(?=[\s\S])[^.,;:!?\n]{0,40}+[^\s.,;:!?]{0,40}+[.,;:!?\s]*+"
#: Full hashes of paragraphs, up to one that ends in 0: sixteen on average, 64 at most.
_SECTION = "(?:[0-9a-f]{31}[1-9a-f]){0,63}[0-9a-f]{32}"
_ROOT, _BRANCH, _LEAF = 32, 8, 6


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), F.lit(0))


def _hash(value: Column) -> Column:
    return F.md5(value.cast("binary"))


def paragraphs(text: Column) -> Column:
    """The pieces of ``text``, none empty, that make up the whole of it in order."""
    return _all(F.coalesce(text, F.lit("")), _PARAGRAPH)


def fingerprint(text: Column) -> Column:
    """The hash tree of ``text``: its root in 32 hexadecimal digits, then for each section
    a blank, 8 digits, a colon and 6 digits for each paragraph. A NULL or empty text has
    a root only."""
    leaves = F.array_join(F.transform(paragraphs(text), _hash), "")

    def branch(section: Column) -> Column:
        short = F.regexp_replace(section, f"([0-9a-f]{{{_LEAF}}})[0-9a-f]{{{32 - _LEAF}}}", "$1")
        return F.concat(F.lit(" "), F.substring(_hash(section), 1, _BRANCH), F.lit(":"), short)

    def tree(sections: Column) -> Column:
        root = _hash(F.array_join(F.transform(sections, _hash), ""))
        return F.concat(root, F.array_join(F.transform(sections, branch), ""))

    return _given(_all(leaves, _SECTION), tree)


def _leaves(tree: Column) -> Column:
    bare = F.regexp_replace(tree, f"^[0-9a-f]{{{_ROOT}}}| [0-9a-f]{{{_BRANCH}}}:", "")
    return F.array_distinct(_all(bare, f"[0-9a-f]{{{_LEAF}}}"))


def _sections(tree: Column) -> Column:
    return _all(tree, " [0-9a-f]+:[0-9a-f]+")


def likeness(one: Column, other: Column) -> Column:
    """How much of two fingerprints' paragraphs they share, from 0 to 1: twice the common
    ones over the sum of both, repeats aside. Equal texts give 1 and an empty text has
    nothing in common with others. NULL if either is NULL."""

    def shared(a: Column, b: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))

    same = F.substring(one, 1, _ROOT) == F.substring(other, 1, _ROOT)
    parts = _given(_leaves(one), lambda a: _given(_leaves(other), lambda b: shared(a, b)))
    return F.when(same, 1.0).when(~same, parts)


def changed_sections(one: Column, other: Column) -> Column:
    """Where two texts differ: numbers from 0 of the sections of fingerprint ``one`` that
    ``other`` lacks. Equal texts give an empty array, as does an empty first text."""
    same = F.substring(one, 1, _ROOT) == F.substring(other, 1, _ROOT)

    def missing(sections: Column, others: Column) -> Column:
        numbers = F.transform(sections, lambda s, i: F.when(~F.array_contains(others, s), i))
        return F.filter(numbers, lambda i: i.isNotNull())

    found = _given(_sections(one), lambda a: _given(_sections(other), lambda b: missing(a, b)))
    return F.when(same, F.array().cast("array<int>")).when(~same, found)


def section_texts(text: Column) -> Column:
    """The text of each section of :func:`fingerprint`, in order."""
    leaves = F.transform(paragraphs(text), _hash)
    sizes = F.transform(_all(F.array_join(leaves, ""), _SECTION), lambda s: (F.length(s) / 32).cast("int"))
    ends = F.aggregate(
        sizes, F.array(F.lit(1)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))
    )

    def pieces(ends: Column, parts: Column) -> Column:
        return F.transform(
            F.slice(ends, 2, F.size(ends) - 1), lambda end, i: F.array_join(F.slice(parts, ends[i], end - ends[i]), "")
        )

    return F.when(
        F.coalesce(text, F.lit("")) != "", _given(ends, lambda e: _given(paragraphs(text), lambda p: pieces(e, p)))
    ).otherwise(F.array().cast("array<string>"))
