"""Long texts in parts that a tokenizer may encode one by one."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

PART = 1 << 18  # characters
CUT = re.compile(r"\x20(?<=\S\x20)(?=\S)")  # a pattern that begins with the blank is found faster


def text_parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each but the first beginning with a blank.

    Cuts lie only before a blank with no other blank beside it: tokenizers that keep a blank with the word
    after it never have a token across such a place. A text without one stays whole.
    """
    at = 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def part_groups(texts: Iterable[str], size: int = PART) -> Iterator[list[tuple[int, str]]]:
    """The parts of all texts in order, each with the index of its text, in lists of about ``size`` characters."""
    group, held = [], 0
    for row, text in enumerate(texts):
        for part in text_parts(text, size):
            group.append((row, part))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group
