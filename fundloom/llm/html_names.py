"""Role hints from an element's tag and attributes. These are model features, not hard rules."""

from __future__ import annotations

import re
import zlib
from functools import reduce
from operator import or_
from typing import NamedTuple

# Maps each role to (tag names, keywords found in class, id and role attributes).
_ROLE_HINTS = {
    "story": ("article", "article articlebody post entry story blog prose"),
    "main": ("main", "main content body text primary"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar share sharing "
        "social related recommended tags",
    ),
    "header": ("header", "header masthead topbar banner"),
    "footer": ("footer address", "footer foot contentinfo copyright colophon legal"),
    "sidebar": ("aside", "sidebar side aside widget rail complementary"),
    "notice": (
        "dialog",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo notice cookie "
        "cookies consent gdpr alert popup modal overlay newsletter subscribe disclaimer",
    ),
    "form": ("form fieldset", "form login signup search"),
    "comments": ("", "comment comments reply replies respond responses discussion"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "item": ("li dt dd td th", ""),
    "inset": ("blockquote pre figure figcaption caption", ""),
    "section": ("section", ""),
}

# Words that combine with a hint without changing its meaning, as in adbox or comment-list.
_FILLER_WORDS = frozenset(
    """area bar block bottom box col column container inner item items left link links list outer
    page panel posts right section site slot top unit wrap wrapper""".split()
)

# Hints that are also common words, so an id combining them with other words may name a topic.
_AMBIGUOUS_HINTS = frozenset(
    """alert consent cookie cookies discussion foot form legal menu navigation notice rail
    recommended related responses search share sharing side social tags""".split()
)

# Names such as has-sidebar, tag-cookies or comments-open describe state or metadata, not a role.
_MODIFIERS = frozenset(
    "has with without no is tag category open closed enabled disabled".split()
)

ROLES = {name: 1 << bit for bit, name in enumerate(_ROLE_HINTS)}
TAG_ROLES, _WORD_ROLES = (
    {
        hint: ROLES[name]
        for name, hints in _ROLE_HINTS.items()
        for hint in hints[index].split()
    }
    for index in (0, 1)
)
CONTENT_ROLES = ROLES["story"] | ROLES["main"]
BOILERPLATE_ROLES = sum(
    ROLES[name]
    for name in ("menu", "header", "footer", "sidebar", "notice", "form", "comments")
)

# Feature hashing width: every word in a name, known or not, sets one of this many bits.
TOKEN_BITS = 32

# Hints of six or more letters also match as substrings, as in usercommentthread.
_DISTINCTIVE_HINT_PATTERN = re.compile(
    "|".join(word for word in _WORD_ROLES if len(word) >= 6)
)

_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class AttributeHints(NamedTuple):
    """Features parsed from an element's attributes.

    ``roles`` is a bitmask of roles from unambiguous names. ``doubtful`` is a bitmask of roles from
    ambiguous ids such as related-work or side-effects, which may name a topic instead.
    """

    roles: int = 0
    doubtful: int = 0
    tokens: int = 0
    hidden: bool = False


def parse_attributes(attributes: str) -> AttributeHints:
    """Parse an element's raw attribute string into ``AttributeHints``."""
    roles, ambiguous_roles, tokens, hidden = AttributeHints()
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            hidden = True
        for token in (
            value.split() if name in ("class", "id", "role", "itemprop") else ()
        ):
            words = [
                part
                for word in _NAME_WORD.findall(token)
                for part in _split_compound_word(word.lower())
            ]
            tokens |= reduce(
                or_, (1 << zlib.crc32(w.encode()) % TOKEN_BITS for w in words), 0
            )
            if _MODIFIERS.isdisjoint(words):
                role_mask = reduce(or_, (_WORD_ROLES.get(word, 0) for word in words), 0)
                role_mask &= ~CONTENT_ROLES if role_mask & BOILERPLATE_ROLES else -1
                if name == "id" and _may_be_topic(words):
                    ambiguous_roles |= role_mask
                else:
                    roles |= role_mask
    return AttributeHints(roles, ambiguous_roles, tokens, hidden)


def _may_be_topic(words: list[str]) -> bool:
    hints = {word for word in words if word in _WORD_ROLES}
    return hints <= _AMBIGUOUS_HINTS and not _FILLER_WORDS.issuperset(
        set(words) - hints
    )


def _split_compound_word(word: str) -> list[str]:
    """Split a word into known hints and fillers, or return it whole with any embedded hints."""
    if word in _WORD_ROLES or word in _FILLER_WORDS:
        return [word]
    for split_index in range(2, min(len(word) - 1, 14)):
        parts = [word[:split_index], word[split_index:]]
        if all(part in _WORD_ROLES or part in _FILLER_WORDS for part in parts):
            return parts
    return [word, *_DISTINCTIVE_HINT_PATTERN.findall(word)]
