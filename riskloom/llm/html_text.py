"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A text-to-tag ratio is computed for each line of a page, excluding link text and boilerplate (elements marked up as
menus, ads, comments and so on). The ratios are smoothed with a Gaussian kernel and thresholded into two clusters. Runs
of lines in the upper cluster are the content regions. The element containing most of their text is treated as the
article, and the short lines at its edges, which smoothing pushes below the threshold, are restored. Unless the markup
declares that element to be the whole article, the surrounding regions are kept too, except for teasers.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.llm.frames import make_text_udf, ensure_parallelism
from riskloom.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    ROOT_TAGS,
    Element,
    Line,
    parse_lines,
)

SIGMA = 1.0

_ARTICLE_SHARE = 2 / 3
# Bylines (an author and date, or a reply link) have fewer characters per tag than this.
_BYLINE_RATIO = 20
# Outside a declared article, a block with fewer characters than this is treated as a label, such as a legal notice.
_LABEL_CHARS = 80
_NUMBER_PATTERN = re.compile(r"\d+")


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text", sigma: float = SIGMA
) -> DataFrame:
    """Add or replace the `output` column with the main text of each page, preserving all other columns.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines; `<br>` ends a block. Null or empty HTML, or a page containing only boilerplate, yields an empty string.
    Malformed markup is parsed on a best-effort basis. Rows are processed independently, so duplicates are preserved.
    `sigma` is the width of the smoothing kernel, in lines.
    """
    return ensure_parallelism(pages).withColumn(output, main_text(col(html), sigma))


def main_text(html: Column, sigma: float = SIGMA) -> Column:
    """Return the column expression behind `extract_main_text`. Also works on streaming DataFrames."""
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    radius = math.ceil(2 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(page or "", kernel / kernel.sum())
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(html.cast("string"))


def compute_content_threshold(ratios: np.ndarray) -> float:
    """Return the boundary between two k-means clusters. The lower centroid is zero, as a page may be all content."""
    threshold = ratios.mean() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _extract_page_text(html: str, kernel: np.ndarray) -> str:
    lines, elements = parse_lines(html)
    chars = np.array([len(line.text) - line.link_chars for line in lines], int)
    is_boilerplate = _boilerplate_mask(lines, elements, chars)
    is_boilerplate |= _comment_thread_mask(lines, elements, chars * ~is_boilerplate)
    chars[is_boilerplate] = 0
    if not chars.any():
        return ""
    # Use a log scale so that one very long paragraph does not push ordinary ones into the lower cluster.
    ratios = np.log1p(chars / [max(line.tags, 1) for line in lines])
    smoothed = np.convolve(ratios, kernel)[len(kernel) // 2 :][: len(lines)]
    is_dense = smoothed >= compute_content_threshold(smoothed)
    article_indices = _find_article_lines(lines, elements, chars * is_dense)
    return "\n".join(
        lines[i].text
        for i in article_indices
        if not is_boilerplate[i] and (is_dense[i] or not _is_link(lines[i]))
    )


def _boilerplate_mask(
    lines: list[Line], elements: list[Element], chars: np.ndarray
) -> np.ndarray:
    """Return a mask of boilerplate lines. A form or `has-sidebar` element that wraps the whole article is exempt."""
    is_boilerplate = np.zeros(len(lines), bool)
    cum_chars = [0, *np.cumsum(chars).tolist()]
    cum_titles = np.cumsum([0, *(line.element.tag == "h1" for line in lines)])
    main = next((element for element in elements if element.tag == "main"), None)
    masked_end = 0
    for element in elements:
        start, end = element.start, element.end
        if element.is_furniture and end > masked_end:
            has_article = (
                cum_titles[end] > cum_titles[start]
                or main is not None
                and start <= main.start
                and main.end <= end
            )
            if not (
                has_article and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
            ):
                is_boilerplate[start:end], masked_end = True, end
    return is_boilerplate


def _comment_thread_mask(
    lines: list[Line], elements: list[Element], chars: np.ndarray
) -> np.ndarray:
    """Return a mask of lines in unlabeled comment threads: similar sibling blocks with bylines, below other text."""
    in_thread = np.zeros(len(lines), bool)
    cum_chars = [0, *np.cumsum(chars).tolist()]
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.tag in ("article", "div", "li") and element.end > element.start:
            sibling_groups[element.parent, element.tag, element.classes].append(element)

    def has_byline(block: Element) -> bool:
        edge_lines = lines[block.start], lines[block.end - 1]
        return (
            block.end - block.start > 1
            and edge_lines[0].element.tag not in HEADING_TAGS
            and any(map(_is_byline, edge_lines))
        )

    for (parent, _, _), blocks in sibling_groups.items():
        if len(blocks) > 1 and all(map(has_byline, blocks)):
            start, end = blocks[0].start, blocks[-1].end
            if 2 * len(blocks) * cum_chars[start] > cum_chars[end] - cum_chars[start]:
                in_thread[
                    parent.start if start == parent.start + 1 else start : end
                ] = True
    return in_thread


def _find_article_lines(
    lines: list[Line], elements: list[Element], dense_chars: np.ndarray
) -> Sequence[int]:
    """Return the article's line indices, given each line's character count (zero outside content regions)."""
    cum_chars = [0, *np.cumsum(dense_chars).tolist()]
    if not cum_chars[-1]:
        return range(0)
    candidates = [
        element
        for element in elements
        if element.tag in CONTAINER_TAGS
        and cum_chars[element.end] - cum_chars[element.start]
        > _ARTICLE_SHARE * cum_chars[-1]
    ]
    # The container with the most direct text qualifies if it has the title, even without most of the page's text.
    direct_chars = Counter()
    for line, count in zip(lines, dense_chars.tolist()):
        direct_chars[line.element.container] += count
    [(largest, _)] = direct_chars.most_common(1)
    if (
        any(line.element.tag == "h1" for line in lines[largest.start : largest.end])
        and largest not in candidates
    ):
        candidates = [
            *(
                container
                for container in candidates
                if container.tag == "article" and largest.in_article
            ),
            largest,
        ]
    if declared_articles := [element for element in candidates if element.is_article]:
        return _extend_to_title(
            lines, declared_articles[-1].start, declared_articles[-1].end
        )

    container = candidates[-1]
    if container.tag in ROOT_TAGS:
        dense_indices = np.flatnonzero(dense_chars)
        start = dense_indices[0]
        end = dense_indices[-1] + 1
        while start > 0 and _is_continuation(lines[start - 1], lines[start]):
            start -= 1
        while end < len(lines) and _is_continuation(lines[end], lines[end - 1]):
            end += 1
        return _extend_to_title(lines, start, end)
    # An article may be split across similar sibling elements, one of which contains most of the text.
    parts = [
        element
        for element in elements
        if (element.parent, element.tag, element.classes)
        == (container.parent, container.tag, container.classes)
        and (
            element is container
            or container.classes
            or container.tag == "section"
            or container.end - container.start == 1
        )
        and cum_chars[element.end] > cum_chars[element.start]
    ]
    return sorted(
        {
            *_extend_to_title(lines, parts[0].start, parts[-1].end),
            *_find_adjacent_lines(lines, elements, dense_chars, container),
        }
    )


def _find_adjacent_lines(
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    container: Element,
) -> list[int]:
    """Return the indices of content lines next to `container` and its ancestors, within the declared article if any."""
    scope, path = container, {container}
    while scope.parent and not scope.is_article:
        path.add(scope := scope.parent)
    is_teaser = _teaser_mask(
        lines,
        [element for element in elements if element not in path],
        scope.tag == "article",
    )
    chars = dense_chars * ~is_teaser
    cum_chars = [0, *np.cumsum(chars).tolist()]
    min_chars = 1 if scope.is_article else _LABEL_CHARS
    indices = [
        i
        for i in range(scope.start, scope.end)
        if lines[i].element in path and chars[i] >= min_chars
    ]
    for block in elements:
        if block.parent in path and block not in path:
            is_body_text = (
                block.tag in ("p", "section") and block.parent.tag not in ROOT_TAGS
            )
            if cum_chars[block.end] - cum_chars[block.start] >= (
                1 if is_body_text else min_chars
            ):
                indices += _extend_to_title(lines, block.start, block.end)
    return [i for i in indices if not is_teaser[i]]


def _teaser_mask(
    lines: list[Line], blocks: list[Element], in_article: bool
) -> np.ndarray:
    """Return a mask of lines in teasers, or in blocks that contain only teasers, links and headings.

    A teaser is another article, or a single-paragraph block that has a link line or belongs to a group of siblings
    with numbered class names.
    """
    is_teaser = np.zeros(len(lines), bool)
    if in_article:
        return is_teaser
    is_link = np.array([2 * line.link_chars > len(line.text) for line in lines])
    is_prose = ~is_link & [
        line.element.tag not in HEADING_TAGS and not _is_byline(line) for line in lines
    ]
    cum_links, cum_paragraphs = (
        [0, *np.cumsum(mask).tolist()] for mask in (is_link, is_prose)
    )
    blocks, numbered_groups = [
        block for block in blocks if block.tag in CONTAINER_TAGS or block.tag == "li"
    ], defaultdict(list)
    for block in blocks:
        has_one_paragraph = cum_paragraphs[block.end] - cum_paragraphs[block.start] == 1
        if (
            block.tag == "article"
            or has_one_paragraph
            and cum_links[block.end] > cum_links[block.start]
        ):
            is_teaser[block.start : block.end] = True
        elif (
            has_one_paragraph
            and block.tag != "section"
            and _NUMBER_PATTERN.search(block.classes)
        ):
            numbered_groups[
                block.parent, block.tag, _NUMBER_PATTERN.sub("", block.classes)
            ].append(block)
    for group in numbered_groups.values():
        if len({block.classes for block in group}) > 2:
            for block in group:
                is_teaser[block.start : block.end] = True
    cum_teasers_or_links, cum_other_prose = (
        [0, *np.cumsum(mask).tolist()]
        for mask in (is_teaser | is_link, is_prose & ~is_teaser)
    )
    for block in blocks:
        if (
            cum_teasers_or_links[block.end] > cum_teasers_or_links[block.start]
            and cum_other_prose[block.end] == cum_other_prose[block.start]
        ):
            is_teaser[block.start : block.end] = True
    return is_teaser


def _extend_to_title(lines: list[Line], start: int, end: int) -> range:
    """Extend a line range to include the headings directly above it, unless it already starts with a heading."""
    if lines[start].element.tag not in HEADING_TAGS:
        while start > 0 and lines[start - 1].element.tag in HEADING_TAGS:
            start -= 1
    return range(start, end)


def _is_continuation(line: Line, neighbour: Line) -> bool:
    return (
        line.element.tag == "p"
        and line.element.parent is neighbour.element.parent
        and not _is_link(line)
    )


def _is_byline(line: Line) -> bool:
    return (
        line.tags > 1
        and len(line.text) < _BYLINE_RATIO * line.tags
        and not line.text.endswith((".", "!", "?"))
    )


def _is_link(line: Line) -> bool:
    return 2 * line.link_chars > len(line.text) and line.element.tag not in HEADING_TAGS
