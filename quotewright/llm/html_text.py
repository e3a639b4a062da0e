"""Extract the main text of web pages by scoring their element trees.

Each paragraph earns points for its length and comma count. These propagate to its ancestors and
decay at each level. An element's score is its points discounted by its link density. The output is
the highest-scoring container plus any siblings that appear to be part of the same article.

Class, id and role names only adjust scores: points are down-weighted as they propagate out of an
element with a boilerplate name. Inside the article, such an element is removed only if its
discounted score, link density or structure also indicates boilerplate. Inline text is never
filtered by name.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.corpus import read_table
from quotewright.llm.html_blocks import (
    HEADINGS,
    PARAGRAPHS,
    TextBlock,
    Element,
    parse_page,
)
from quotewright.llm.html_names import BoilerplateSignal
from quotewright.llm.words import map_texts

_COMMAS = ",，、،"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Multiplier and cap for the bonus given to elements marked as article content.
_ARTICLE_FACTOR, _ARTICLE_BONUS = 3, 25
# Weights for points propagated out of suspected boilerplate, and the minimum score at which such
# an element can still be selected.
_SCORE_MULTIPLIERS = {
    BoilerplateSignal.NONE: 1,
    BoilerplateSignal.SLIGHT: 0.7,
    BoilerplateSignal.STRONG: 0.02,
}
_MIN_SUSPECT_SCORE = 2
# Bonus multiplier for paragraphs that are siblings of the title.
_TITLE_BONUS = 2
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_POINTS = 10
_HIGH_LINK_DENSITY = 0.5
_VERY_HIGH_LINK_DENSITY = 0.9
# Maximum length of a label or list item, and minimum length of an article.
_LABEL_CHARS, _ARTICLE_CHARS = 30, 150
_CELLS = PARAGRAPHS | {"td", "th", "tr", "thead", "tbody"}
_LISTS = {"ul", "ol", "dl", "table"}
_PROSE = PARAGRAPHS | _LISTS | {"blockquote", "figure"}

# Common comment section headings and navigation link labels.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments?|replies)( \(\d+\))?:?|leave a \w+"
)
_NAVIGATION_LABEL_PATTERN = re.compile(
    r"(?i)\b(related|more|also|popular|latest|recommended|share|tweet|follow|tags|categories"
    r"|next|previous|home|contents|menu)\b"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Parse each row's full ``html``; return ``page_id``, ``url``, main ``text`` and ``n_chars``.

    Blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed. Null pages, empty pages and pages without an article yield an empty
    string. Ties between containers are broken by document order. Rows are processed independently,
    so duplicates are preserved and there is no shuffle. Other columns are ignored, and empty input
    yields an empty result.
    """

    def extract_batch(pages: pa.Array) -> list:
        encoded_pages = pages.cast(pa.large_binary()).to_pylist()
        texts = (
            extract_article_text((html or b"").decode(errors="replace"))
            for html in encoded_pages
        )
        return [pa.array(texts, pa.string())]

    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    extracted_df = map_texts(html_df, extract_batch, "text string")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def html_extraction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in ``data_dir``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    title_ancestors = _with_ancestors(
        {element for element in elements if element.tag == "h1"}, elements
    )
    _apply_heading_hints(elements, blocks, title_ancestors)
    _accumulate_element_stats(elements, blocks)
    if wrappers := _find_layout_wrappers(elements, title_ancestors):
        for wrapper in wrappers:
            wrapper.doubt_as(BoilerplateSignal.NONE)
        _accumulate_element_stats(elements, blocks)
    if not (best := _find_best_container(elements, blocks, title_ancestors)):
        return ""
    best = _find_article_root(best)
    sections = {best, *_find_peer_sections(best, elements, blocks)}
    content = _with_descendants(
        sections | {e for e in elements if _is_content_sibling(best, e)}, elements
    )
    boilerplate = _with_descendants(
        _find_nested_boilerplate(best, content, elements, blocks) - {best}, elements
    )
    content -= boilerplate

    def should_keep(block: TextBlock, next_block: TextBlock) -> bool:
        if next_block.element not in boilerplate or block.element.tag == "h1":
            return True
        return not (
            _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
            or _is_navigation_label(block)
        )

    pairs = zip(blocks, blocks[1:] + blocks[-1:], strict=True)
    return "\n".join(
        block.text
        for block, next_block in pairs
        if block.element in content and should_keep(block, next_block)
    )


def _apply_heading_hints(
    elements: list[Element], blocks: list[TextBlock], title_ancestors: set[Element]
) -> None:
    """Use each container's leading heading to distinguish article sections from comment threads."""
    for element in elements[1:]:
        if (
            element.stop - element.start > 1
            and blocks[element.start].element.tag in HEADINGS
        ):
            if (
                _COMMENTS_HEADING_PATTERN.fullmatch(blocks[element.start].text)
                and element not in title_ancestors
            ):
                element.hint = element.hint._replace(
                    doubt=BoilerplateSignal.STRONG, may_be_frame=False
                )
            elif element.hint.doubt and element.hint.may_be_topic and element.in_text:
                if not _is_navigation_label(blocks[element.start]):
                    element.doubt_as(BoilerplateSignal.SLIGHT)


def _find_layout_wrappers(
    elements: list[Element], title_ancestors: set[Element]
) -> set[Element]:
    """Find forms and layout elements wrapping the main text, unless an article is outside them."""
    flagged = {
        element
        for element in elements
        if element.hint.doubt == BoilerplateSignal.STRONG
    }
    candidates = {
        e
        for e in flagged
        if e.tag != "header" and (e.hint.may_be_frame or e in title_ancestors)
    }
    if not candidates:
        return set()
    content_roots = {e.parent for e in elements if e.tag in HEADINGS}
    content_roots |= {element for element in elements if element.hint.promising}
    candidates &= _with_ancestors(content_roots, elements) - _with_descendants(
        flagged - candidates, elements
    )
    wrapper = max(
        filter(candidates.__contains__, elements),
        key=_non_link_chars,
        default=elements[0],
    )
    unflagged_roots = content_roots - _with_descendants(flagged, elements)
    if _non_link_chars(wrapper) <= _non_link_chars(elements[0]) or any(
        _non_link_chars(e) >= (1 if e.tag in ("article", "main") else _ARTICLE_CHARS)
        for e in unflagged_roots
    ):
        return set()
    return _with_ancestors({wrapper}, elements)


def _find_best_container(
    elements: list[Element], blocks: list[TextBlock], title_ancestors: set[Element]
) -> Element | None:
    title_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    weights, scores = {None: 1.0}, {}
    for element in elements:
        weights[element] = (
            weights[element.parent] * _SCORE_MULTIPLIERS[element.hint.doubt]
        )
        if element.points:
            score = weights[element] * _score(element, headed=element in title_parents)
            if (
                weights[element] > _SCORE_MULTIPLIERS[BoilerplateSignal.STRONG]
                or score >= _MIN_SUSPECT_SCORE
            ):
                scores[element] = score
    # If an <article> contains the title, restrict the search to its subtree.
    titled_articles = {
        element
        for element in scores
        if element.tag == "article" and element in title_ancestors
    }
    candidates = _with_descendants(titled_articles or {elements[0]}, elements)
    return max(filter(candidates.__contains__, scores), key=scores.get, default=None)


def _find_peer_sections(
    best: Element, elements: list[Element], blocks: list[TextBlock]
) -> list[Element]:
    """Find sibling sections with the same heading level, if ``best`` is a section under a title."""
    siblings = [e for e in elements if e.parent is best.parent and e.start < e.stop]
    leading_tag = blocks[best.start].element.tag
    if (
        leading_tag not in HEADINGS
        or best.hint.promising
        or all(e.tag != "h1" for e in siblings)
    ):
        return []
    return [
        e
        for e in siblings
        if e.own_points and blocks[e.start].element.tag == leading_tag
    ]


def _find_nested_boilerplate(
    best: Element,
    content: set[Element],
    elements: list[Element],
    blocks: list[TextBlock],
) -> set[Element]:
    """Find boilerplate elements nested inside the article."""
    # Comment threads are repeated containers that, unlike article sections, lack a leading heading.
    container_counts = Counter(
        (e.parent, e.tag, e.classes)
        for e in content
        if e.tag in ("div", "li")
        and e.stop - e.start > 1
        and blocks[e.start].element.tag not in HEADINGS
    )
    comment_threads = {
        parent for (parent, _, _), count in container_counts.items() if count > 1
    }

    def ends_in_sentence(element: Element) -> bool:
        _, text, link_chars = blocks[element.stop - 1]
        return text[-1] in ".!?" and link_chars < _VERY_HIGH_LINK_DENSITY * len(text)

    def is_boilerplate(element: Element) -> bool:
        is_link_heavy = _link_density(
            element
        ) > _HIGH_LINK_DENSITY and not ends_in_sentence(element)
        if is_link_heavy or element.has_controls or element in comment_threads:
            return True
        has_low_score = _SCORE_MULTIPLIERS[
            BoilerplateSignal.STRONG
        ] * element.points < max(best.points, _MIN_SUSPECT_SCORE)
        return element.hint.doubt == BoilerplateSignal.STRONG and has_low_score

    def is_content(links: Element) -> bool:
        """Return whether the links belong to the preceding text, e.g. citations or ingredients."""
        prev_block = blocks[links.start - 1]
        if not links.start or prev_block.element not in content:
            return False
        if links.tag not in _LISTS:
            return ends_in_sentence(links)
        if _is_navigation_label(prev_block) or _is_navigation_label(
            blocks[links.start]
        ):
            return False
        has_intro = prev_block.element.tag in HEADINGS - {
            "h1"
        } or prev_block.text.endswith(":")
        is_teaser_list = links.chars > _LABEL_CHARS * (links.stop - links.start)
        is_teaser_list &= _link_density(links) > _VERY_HIGH_LINK_DENSITY
        return has_intro or (
            not is_teaser_list and (best.hint.promising or links.stop < best.stop)
        )

    flagged = {
        element for element in content if element.hint.doubt and is_boilerplate(element)
    }
    return flagged | {
        links
        for links in _find_menus(elements, blocks) & content
        if not is_content(links)
    }


def _is_navigation_label(block: TextBlock) -> bool:
    is_label = len(block.text) <= _LABEL_CHARS and block.text[-1] not in ".!?"
    return is_label and bool(_NAVIGATION_LABEL_PATTERN.search(block.text))


def _find_menus(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Find containers with high link density, ignoring their nested menus and boilerplate."""
    excess_link_chars, menus = Counter(), set()
    for block in blocks:
        excess_link_chars[block.element] += block.link_chars - _HIGH_LINK_DENSITY * len(
            block.text
        )
    for element in reversed(elements[1:]):
        if excess_link_chars[element] > 0 and element.tag not in _CELLS:
            menus.add(element)
        elif element.hint.doubt != BoilerplateSignal.STRONG:
            excess_link_chars[element.parent] += excess_link_chars[element]
    return menus


def _with_ancestors(leaves: set[Element], elements: list[Element]) -> set[Element]:
    result = set(leaves)
    for element in reversed(elements[1:]):
        if element in result:
            result.add(element.parent)
    return result


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _accumulate_element_stats(elements: list[Element], blocks: list[TextBlock]) -> None:
    for element in elements:
        element.chars = element.link_chars = element.points = element.own_points = 0
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        points = (
            min(len(text) / 25, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, _COMMAS))
        )
        points *= 1 - link_chars / len(text)
        if element.tag in PARAGRAPHS:
            element, points = (
                element.parent,
                points * _SCORE_MULTIPLIERS[element.hint.doubt],
            )
        element.own_points += points
        for weight in _ANCESTOR_WEIGHTS:
            element.points += points * weight
            points *= _SCORE_MULTIPLIERS[element.hint.doubt]
            if not (element := element.parent):
                break
    for element in reversed(elements[1:]):
        element.parent.has_controls |= element.tag == "form"
        if element.hint.doubt != BoilerplateSignal.STRONG:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _score(element: Element, headed: bool) -> float:
    bonus = element.hint.promising * min(
        _ARTICLE_FACTOR * element.points, _ARTICLE_BONUS
    )
    bonus += _TITLE_BONUS * headed * element.own_points
    return (element.points + bonus) * (1 - _link_density(element))


def _non_link_chars(element: Element) -> int:
    return element.chars - element.link_chars


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _find_article_root(best: Element) -> Element:
    """Return the enclosing ``<article>``, or else the outermost wrapper that adds no text."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while not best.hint.promising and best.parent and best.parent.chars == best.chars:
        best = best.parent
    return best


def _is_content_sibling(best: Element, candidate: Element) -> bool:
    """Return whether ``candidate`` is a sibling of ``best`` that belongs to the same article."""
    if (
        candidate.parent is not best.parent
        or _link_density(candidate) > _HIGH_LINK_DENSITY / 2
    ):
        return False
    if candidate.tag == "h1" and best.tag != "article":
        return True
    has_same_markup = (candidate.tag, candidate.classes) == (best.tag, best.classes)
    if (
        has_same_markup
        and (best.classes or best.tag == "section")
        and best.tag != "article"
    ):
        return True
    if best.hint.promising:
        # The page marks its article content explicitly, so siblings must be marked too.
        return (
            candidate.hint.promising
            and candidate.points >= _SIBLING_SCORE_RATIO * best.points
        )
    # Count only direct paragraphs, since comment threads wrap each comment in its own container.
    min_points = max(_MIN_SIBLING_POINTS, _SIBLING_SCORE_RATIO * best.points)
    return candidate.own_points >= min_points or candidate.tag in _PROSE
