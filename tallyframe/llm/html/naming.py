"""Infer an element's purpose in the page from its class, id and role attributes."""

from __future__ import annotations

import re

# Class, id and role keywords for each hint. Earlier hints take precedence.
_HINT_KEYWORDS = {
    "comments": "comment comments commentlist reply replies responses respond discussion disqus",
    "advert": """ad ads adsbygoogle adv advert adverts advertisement advertising sponsor sponsored
        promo""",
    "notice": """cookie cookies consent gdpr notice alert popup modal overlay banner newsletter
        subscribe signup login paywall""",
    "menu": """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar
        share sharing social tags search""",
    "aside": """sidebar aside side rail widget complementary related recommended popular trending
        teaser footer foot contentinfo copyright legal""",
    "header": "header masthead topbar",
    "content": "article content entry main post story body text",
}
# Words that describe an element's layout or position rather than its topic.
_LAYOUT_WORDS = frozenset("""
    area articles bar block bottom box btn button buttons col column container desktop form global
    holder icons inline inner item items left link links list mobile module outer page panel policy
    posts primary right secondary section site slot stories thread top unit user wrap wrapper
    """.split())

HINT_IDS = {
    kind: hint_id for hint_id, kind in enumerate([*_HINT_KEYWORDS, "other", "unnamed"])
}
_WORD_TO_HINT_ID = {
    word: HINT_IDS[kind]
    for kind, words in _HINT_KEYWORDS.items()
    for word in words.split()
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def _words(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]


def hint(names: str) -> int:
    """Return the highest-priority id in ``HINT_IDS`` matched by any word in ``names``."""
    hint_ids = (_WORD_TO_HINT_ID.get(word, HINT_IDS["other"]) for word in _words(names))
    return min(hint_ids, default=HINT_IDS["unnamed"])


def is_topic(element_id: str) -> bool:
    """Check whether an id, such as "legal-background", has a word that is not a hint or layout word."""
    return any(
        word not in _WORD_TO_HINT_ID and word not in _LAYOUT_WORDS
        for word in _words(element_id)
    )


def is_slug_of(element_id: str, heading: str) -> bool:
    """Check whether an id is a slug of the heading text."""
    return _words(element_id) == _words(heading.lower())
