"""Cutting texts into short segments that tokenizers encode alike alone.

Neither a byte-level vocabulary nor a piece vocabulary joins characters across
the blank before a word, so the tokens of a text are those of its segments, one
after another. Few distinct segments make up most of a corpus, so workers can
keep what they found for each.
"""

from __future__ import annotations

import re

# Texts in which a blank stands beside other white space, or the mark by which
# piece vocabularies write a blank.
UNEVEN = re.compile(r" \s|^ | \Z|▁")
SINGLE_BLANK = re.compile(r" (?<=[^\s▁] )(?=\S)")
LONGEST = 40  # characters; longer segments hardly recur


def segments(text: str) -> list[str]:
    """The parts of ``text`` between single blanks; put a blank before each and
    join them, and the result is the text with a blank before it. An empty text
    has none."""
    if not text:
        return []
    return SINGLE_BLANK.split(text) if UNEVEN.search(text) else text.split(" ")
