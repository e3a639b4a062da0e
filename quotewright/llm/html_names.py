"""Classify HTML elements as content or boilerplate from their class, id and role names."""

import re
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple


class BoilerplateSignal(IntEnum):
    """How strongly a name indicates that its element is boilerplate."""

    NONE = 0
    SLIGHT = 1
    """An ambiguous boilerplate word in an unrelated name, such as ``binary-search``."""
    STRONG = 2


# Words that unambiguously indicate boilerplate.
_STRONG_BOILERPLATE_WORDS = set(
    """ad ads adsense adsbygoogle advert adverts advertisement sponsored promo nav navbar menubar
    breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer contentinfo sidebar aside
    complementary newsletter signup comment comments commentlist disqus gdpr popup
    alertdialog""".split()
)
# Words that can indicate either boilerplate or an article's topic.
_AMBIGUOUS_BOILERPLATE_WORDS = set(
    """advertising sponsor banner navigation menu header widget related recommended share sharing
    social subscribe login search reply replies respond discussion cookie cookies consent notice
    alert dialog modal overlay""".split()
)
# Content words indicate the article. Neutral words only describe position or structure.
_CONTENT_WORDS = set("article body content entry main post story text".split())
_NEUTRAL_WORDS = set(
    """site page global primary secondary top bottom left right inner outer inline sticky fixed js
    layout wrap wrapper container area region block section panel box bar list item items links link
    button buttons icons tools form slot unit media message info warning reader user thread posts
    articles stories""".split()
)
# Page regions that often appear in the names of full-page layout wrappers.
_REGION_WORDS = set(
    "sidebar aside nav navbar navigation menu header footer widget".split()
)

_STATE_PREFIX_PATTERN = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ContentHint(NamedTuple):
    """The combined classification of all of an element's names."""

    doubt: BoilerplateSignal = BoilerplateSignal.NONE
    promising: bool = False
    """Whether any name contains a content word and no boilerplate words."""
    may_be_topic: bool = True
    """Whether the flagged names could describe the topic of an article section."""
    may_be_frame: bool = True
    """Whether the flagged names could describe a layout wrapper, like ``content-sidebar-wrap``."""


def classify_names(names: Iterable[str], in_content: bool) -> ContentHint:
    """Classify each name independently and combine the results.

    If ``in_content`` is true, a header is treated as an article header rather than a page header.
    """
    hint = ContentHint()
    for name in names:
        words = (
            set()
            if _STATE_PREFIX_PATTERN.match(name)
            else {word.lower() for word in _WORD_PATTERN.findall(name)}
        )
        flagged_words = (words & _STRONG_BOILERPLATE_WORDS) | (
            words & _AMBIGUOUS_BOILERPLATE_WORDS
        )
        if not flagged_words:
            hint = (
                hint
                if words.isdisjoint(_CONTENT_WORDS)
                else hint._replace(promising=True)
            )
            continue
        unknown_words = words - flagged_words - _NEUTRAL_WORDS - _CONTENT_WORDS
        is_ambiguous = flagged_words <= _AMBIGUOUS_BOILERPLATE_WORDS
        is_content = (in_content or words & _CONTENT_WORDS) and words.isdisjoint(
            ("site", "global", "main")
        )
        is_content_header = flagged_words == {"header"} and is_content
        is_topical = (
            (words == flagged_words or bool(unknown_words))
            if is_ambiguous
            else len(unknown_words) > 1
        )
        hint = ContentHint(
            max(
                hint.doubt,
                (
                    BoilerplateSignal.SLIGHT
                    if is_content_header or (is_ambiguous and unknown_words)
                    else BoilerplateSignal.STRONG
                ),
            ),
            hint.promising,
            hint.may_be_topic and flagged_words != {"header"} and is_topical,
            hint.may_be_frame and flagged_words <= _REGION_WORDS and len(words) > 1,
        )
    return hint
