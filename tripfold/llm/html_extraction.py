"""Extract the main text of web pages using tag-path ratios.

An article's blocks share a few root-to-leaf tag paths that hold long, punctuated text.
For each page:

1. Sum text length and punctuation count per path, and normalise by the path's node count.
2. Smooth both ratios over the path tree, so that headings and lists inherit the ratios of the
   surrounding paragraphs.
3. Combine the ratios into one score, and select the paths that score close to the maximum.

Paths marked up as boilerplate (menus, ads, comments) and paths with high link density get ratios
of zero. This matters on pages where the footer is longer than the article.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm.corpus import sanitize_text
from tripfold.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    iter_rows,
    slice_batches,
)

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")

_TEXT_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
_GROUPING_TAGS = _TEXT_TAGS | frozenset("blockquote dl figure hgroup ol ul".split())
_CONTENT_TAGS = frozenset("blockquote figure h1 pre table".split())
_WRAPPING_TAGS = frozenset("article div form section".split())

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")
_WORD = re.compile(r"[a-z]+")
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b")

# Fraction of a container's ratios that propagates to its parent.
_DECAY = 0.25
# Weights for paths outside the page's <article> or <main>, and for paths near the <h1>.
_OUTSIDE_WEIGHT, _HEADLINE_WEIGHT = 0.05, 3.0
# An <h1> at most this many blocks before the selected text is its headline, regardless of score.
_MAX_HEADLINE_DISTANCE = 3

_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Apply :func:`extract_page_text` to the ``html`` column, without a shuffle.

    Returns one row per input row with ``page_id``, ``url``, ``text`` and ``n_chars``. Null and
    duplicate ids and URLs are passed through. Null pages, empty pages and pages without main
    content produce an empty text.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 4 << 20, "html"):
            extracted = (
                (*row[:2], extract_page_text(row[2], threshold))
                for row in iter_rows([batch])
            )
            yield rows_to_batch(
                [(*row, len(row[2])) for row in extracted], _EXTRACTED_SCHEMA
            )

    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    sanitized_pages = pages.select(page_id, url, sanitize_text("html").alias("html"))
    return map_batches(sanitized_pages, extract_batches, _EXTRACTED_SCHEMA)


def extract_page_text(page: str, threshold: float = 0.5) -> str:
    """Return blocks whose paths score at least ``threshold`` times the maximum, one per line."""
    elements, blocks = parse_blocks(page)
    paths, block_paths = _build_tag_paths(elements, blocks)
    _compute_path_ratios(paths)
    _smooth_path_ratios(paths)
    min_score = threshold * max(
        (path.score for path in paths if path.is_prose), default=0
    )
    selected = [path.is_prose and path.score >= min_score for path in block_paths]
    start = selected.index(True) if any(selected) else 0
    for i in range(max(0, start - _MAX_HEADLINE_DISTANCE), start):
        selected[i] = block_paths[i].tag == "h1" and block_paths[i].is_prose
    return "\n".join(block.text for block in compress(blocks, selected))


@dataclass(slots=True, eq=False)
class _Path:
    """Statistics for the text directly inside all elements that share a tag and class path.

    ``furniture`` flags boilerplate. ``is_box`` flags a named container, i.e. a <div> or <section>
    with its own class, id or role.
    """

    tag: str
    parent: "_Path | None"
    furniture: bool = False
    in_article: bool = False
    in_landmark: bool = False
    is_box: bool = False
    n_elements: int = 0
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    containers: set = field(default_factory=set)
    text_ratio: float = 0.0
    mark_ratio: float = 0.0

    @property
    def is_prose(self) -> bool:
        passes_link_filter = 3 * self.link_chars <= 2 * self.chars or self.tag == "h1"
        return self.n_blocks > 0 and passes_link_filter and not self.furniture

    @property
    def score(self) -> float:
        """Combine both ratios, weighting length higher so unpunctuated text can still rank first."""
        return self.text_ratio**0.75 * (1 + self.mark_ratio) ** 0.25


def _build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[_Path], list[_Path]]:
    """Return all tag paths with aggregated statistics (parents first) and each block's path."""
    root = _Path("body", None)
    paths = {(): root}
    path_by_element = {elements[0]: root}

    def get_or_create_path(
        parent: _Path, tag: str, names: str, is_boilerplate: bool, has_h1: bool
    ) -> _Path:
        # Containers of an <h1> get a separate path from otherwise identical containers.
        key = (parent, tag, _SERIAL_NUMBER.sub("", names), is_boilerplate, has_h1)
        if key not in paths:
            in_article = parent.in_article or tag == "article"
            in_landmark = parent.in_landmark or tag in ("article", "main")
            is_named_container = bool(names) and tag in ("div", "section")
            paths[key] = _Path(
                tag, parent, is_boilerplate, in_article, in_landmark, is_named_container
            )
        return paths[key]

    h1_containers = _find_elements_containing(elements, "h1")
    # Exempt wrappers of the main content from the name-based boilerplate check.
    wrappers = _find_elements_containing(elements, "main") | (
        h1_containers & _find_large_containers(elements, blocks)
    )
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        if element.tag == "h1" and parent.in_article and parent.tag != "article":
            # The headline is part of the article even if its enclosing header is boilerplate.
            parent = parent.parent
        is_boilerplate = parent.furniture or (
            element not in wrappers and _has_boilerplate_name(element)
        )
        path_by_element[element] = get_or_create_path(
            parent, element.tag, element.names, is_boilerplate, element in h1_containers
        )
        path_by_element[element].n_elements += 1

    block_paths = []
    for text, link_chars, element in blocks:
        path = path_by_element[element]
        is_bare_text = element.tag not in _TEXT_TAGS
        if is_bare_text:
            path = get_or_create_path(path, "#text", "", path.furniture, has_h1=False)
        path.n_blocks += 1
        path.chars += len(text)
        path.link_chars += link_chars
        path.marks += len(_PUNCTUATION.findall(text))
        path.containers.add(element if is_bare_text else element.parent)
        block_paths.append(path)
    return list(paths.values()), block_paths


def _has_boilerplate_name(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if not element.names or element.tag in HEADINGS or element.tag == "main":
        return False
    return not _BOILERPLATE_WORDS.isdisjoint(
        _WORD.findall(_MODIFIER_CLASS.sub("", element.names))
    )


def _find_elements_containing(elements: list[Element], tag: str) -> set[Element]:
    """Return the elements with the given tag and all their ancestors."""
    matches = {element for element in elements if element.tag == tag}
    for element in reversed(elements[1:]):
        if element in matches:
            matches.add(element.parent)
    return matches


def _find_large_containers(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the containers that hold more than two thirds of the page's text."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    large_elements = (
        element
        for element in elements
        if 3 * char_counts[element] > 2 * char_counts[elements[0]]
    )
    return {element for element in large_elements if element.tag in _WRAPPING_TAGS}


def _compute_path_ratios(paths: list[_Path]) -> None:
    """Set each prose path's text and punctuation ratios in place.

    Paths spanning many containers are penalised: user comments have one container each, whereas
    an article's paragraphs share a single container.
    """
    prose_paths = [path for path in paths if path.is_prose]
    has_landmark = any(path.in_landmark for path in prose_paths)
    h1_parents = {path.parent for path in prose_paths if path.tag == "h1"}
    # If the landmarks (<article>, <main>) hold both the headline and other text, ignore the rest.
    has_full_article = (
        len({path.tag == "h1" for path in prose_paths if path.in_landmark}) == 2
    )
    for path in prose_paths:
        weight = 1 / math.sqrt(path.n_blocks * len(path.containers))
        if has_landmark and not path.in_landmark:
            weight *= 0 if has_full_article else _OUTSIDE_WEIGHT
        if path.parent in h1_parents or path.parent.parent in h1_parents:
            weight *= _HEADLINE_WEIGHT
        path.text_ratio, path.mark_ratio = weight * path.chars, weight * path.marks


def _smooth_path_ratios(paths: list[_Path]) -> None:
    """Accumulate ratios up the path tree with decay, then propagate the maximum back down.

    A named container between the main paragraphs is part of the article if it holds a heading,
    paragraphs or other content. Otherwise it does not inherit its parent's ratios.
    """
    prose_paths = [path for path in paths if path.is_prose]
    h1_parents = {path.parent for path in prose_paths if path.tag == "h1"} - {paths[0]}
    paragraphs = (path for path in prose_paths if path.tag not in HEADINGS)
    main_container = max(
        paragraphs, key=lambda path: path.text_ratio, default=paths[0]
    ).parent
    paths_with_content = {path for path in paths if path.tag in _CONTENT_TAGS}
    paths_with_content.update(path for path in prose_paths if path.tag in HEADINGS)
    paths_with_paragraphs = {path for path in prose_paths if path.tag in _TEXT_TAGS}
    for path in reversed(paths[1:]):
        parent = path.parent
        is_part_of_parent = path.tag in _GROUPING_TAGS or path.tag == "#text"
        weight = (
            1
            if is_part_of_parent or parent.in_article or parent in h1_parents
            else _DECAY
        )
        parent.text_ratio += weight * path.text_ratio
        parent.mark_ratio += weight * path.mark_ratio
        if path in paths_with_content:
            paths_with_content.add(parent)
        # Treat paragraphs that each have their own container as a comment thread.
        is_comment_thread = (
            path.tag in ("article", "div") and path.n_elements > parent.n_elements
        )
        if path in paths_with_paragraphs and not is_comment_thread:
            paths_with_paragraphs.add(parent)
    paths_with_content |= paths_with_paragraphs
    for path in paths[1:]:
        if (
            not path.is_box
            or path.parent is not main_container
            or path in paths_with_content
        ):
            path.text_ratio = max(path.text_ratio, path.parent.text_ratio)
            path.mark_ratio = max(path.mark_ratio, path.parent.mark_ratio)
