"""Extract the main text of web pages using text-to-tag ratios.

Article content has a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are
smoothed with a Gaussian kernel, and two-means clustering finds a per-page threshold between the two
(Weninger et al., "CETR: content extraction via tag ratios", 2010). Lines above the threshold mark
the content regions. Each region is expanded to its element's boundaries, which preserves headings
and short paragraphs, and then into adjacent dense blocks.
"""

from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.columns import text_or_empty
from ledgerlake.llm.html_lines import (
    Container,
    BoilerplateElement,
    Line,
    parse_html_lines,
)

SIGMA = 1.0
MIN_REGION_SHARE = 0.25

# Score multiplier for a region that contains the page's headline or is an article element.
_ARTICLE_BONUS = 4

# A masthead or sign-up form may also contain the headline, but not this much body text.
_MIN_WRAPPER_CHARS = 400


def extract_main_text(
    pages: DataFrame,
    sigma: float = SIGMA,
    min_region_share: float = MIN_REGION_SHARE,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Extract the main text of each page into ``text_col``, without a shuffle.

    ``sigma`` is the smoothing width, in lines. Dense blocks adjacent to the top-scoring region are
    included regardless of class or size. Non-adjacent siblings with the same tag and class are
    included if they have at least ``min_region_share`` of its dense text. Character references are
    decoded, whitespace is collapsed, and blocks are joined with one space in document order.

    Null or empty HTML and pages without content yield an empty string. Each page is parsed in full,
    regardless of length, and independently of other rows. Other columns pass through, but an
    existing ``text_col`` is overwritten. Empty input returns an empty DataFrame.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive.")

    @arrow_udf("string")
    def extract_texts(batch: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(html.as_py(), sigma, min_region_share) for html in batch
        )
        return pa.array(texts, pa.string(), size=len(batch))

    return pages.withColumn(text_col, extract_texts(text_or_empty(html_col)))


def extract_page_text(
    html: str, sigma: float = SIGMA, min_region_share: float = MIN_REGION_SHARE
) -> str:
    """Extract the main text of a single page."""
    lines = _clear_wrapper_hints(parse_html_lines(html))
    if not lines:
        return ""
    ratios = tag_ratios(lines)
    log_ratios = np.log1p(ratios)
    smoothed = gaussian_smooth(log_ratios, sigma)
    # Smoothing may include a short line among long ones, but must not drop an isolated long line.
    threshold = two_means_threshold(smoothed)
    is_dense = (np.maximum(smoothed, log_ratios) >= threshold) & (ratios > 0)
    is_core = is_dense & (np.minimum(smoothed, log_ratios) >= threshold)
    is_menu = _link_list_mask(lines)
    regions = _find_content_regions(lines, is_dense, min_region_share)
    is_content = (
        _region_mask(
            lines, regions | _find_adjacent_regions(lines, regions, is_core, is_menu)
        )
        & ~is_menu
    )
    is_content[_find_preceding_headline(lines, is_content)] = True
    return " ".join(
        line.text for line in compress(lines, is_content) if not line.furniture
    )


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return each line's characters per tag, excluding link text and text marked as boilerplate."""
    char_counts = [
        0 if line.furniture else max(len(line.text) - line.link_chars, 0)
        for line in lines
    ]
    return np.array(char_counts) / np.maximum([line.tags for line in lines], 1)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, padding both ends with the edge values."""
    radius = int(np.ceil(3 * sigma))
    offsets = np.arange(-radius, radius + 1)
    kernel = np.exp(-0.5 * (offsets / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def two_means_threshold(values: np.ndarray) -> float:
    """Return the lowest value of the upper cluster in the split that minimizes squared error."""
    sorted_values = np.sort(values)
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(prefix_sums**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _clear_wrapper_hints(lines: list[Line]) -> list[Line]:
    """Clear the boilerplate hint on an element that wraps the main content.

    A wrapper contains the headline and much more text than all unmarked lines combined. Boilerplate
    nested inside it stays marked. A page with an unmarked headline has no such wrapper.
    """
    headline_elements = [line.furniture for line in lines if line.headline]
    candidates = [element for element in headline_elements if element and element.hint]
    if not candidates or None in headline_elements:
        return lines
    char_counts: Counter[BoilerplateElement | None] = Counter()
    for line in lines:
        char_counts[line.furniture] += max(len(line.text) - line.link_chars, 0)
    wrapper = max(candidates, key=char_counts.get)
    if char_counts[wrapper] < max(
        _ARTICLE_BONUS * char_counts[None], _MIN_WRAPPER_CHARS
    ):
        return lines
    return [
        line._replace(furniture=None) if line.furniture == wrapper else line
        for line in lines
    ]


def _find_preceding_headline(lines: list[Line], is_content: np.ndarray) -> list[int]:
    """Return the index of a headline directly before the article body's element, if any."""
    candidates = [idx for idx, line in enumerate(lines) if not line.furniture]
    body_indices = [idx for idx in candidates if is_content[idx]]
    if (
        not body_indices
        or body_indices[0] == candidates[0]
        or any(lines[idx].headline for idx in body_indices)
    ):
        return []
    idx = candidates[candidates.index(body_indices[0]) - 1]
    previous_line = lines[idx]
    # Exclude site names, which link to the home page or are separated from the article by a menu.
    is_adjacent = not any(
        line.link_chars >= len(line.text) for line in lines[idx : body_indices[0]]
    )
    return [idx] if previous_line.headline and is_adjacent else []


def _find_content_regions(
    lines: list[Line], is_dense: np.ndarray, min_share: float
) -> set[Container]:
    """Return the top-scoring container by dense text, plus same-kind siblings that continue it."""
    weights: Counter[Container] = Counter()
    for line in compress(lines, is_dense):
        weights[line.container] += len(line.text)
    if not weights:
        return set()
    headline_containers = {
        line.container for line in lines if line.headline and not line.furniture
    }
    best = max(
        weights,
        key=lambda c: weights[c]
        * _ARTICLE_BONUS ** (c.is_article + (c in headline_containers)),
    )
    runs = [
        (line.container, run)
        for line, run in compress(zip(lines, np.cumsum(~is_dense)), is_dense)
    ]
    siblings = [
        (container, run) for container, run in runs if container.kind == best.kind
    ]
    content_runs = {
        run
        for container, run in siblings
        if weights[container] >= min_share * weights[best]
    }
    return {container for container, run in siblings if run in content_runs}


def _find_adjacent_regions(
    lines: list[Line], regions: set[Container], is_core: np.ndarray, is_menu: np.ndarray
) -> set[Container]:
    """Return the containers adjacent to ``regions`` that contain a core line.

    A core line is dense both before and after smoothing. Expansion stops at the headline (going
    up), a menu, an article element boundary or a comment thread. Threads are detected as repeated
    blocks that each start with a plain label, such as a username.
    """
    in_region = _region_mask(lines, regions)
    candidates = (idx for idx, line in enumerate(lines) if not line.furniture)
    blocks = [
        (container, [*indices])
        for container, indices in groupby(candidates, lambda idx: lines[idx].container)
    ]
    first_indices = {container: indices[0] for container, indices in reversed(blocks)}
    labelled = {
        container
        for container, idx in first_indices.items()
        if not (is_core[idx] or lines[idx].prose)
    }
    post_counts = Counter(
        container.kind
        for container, indices in blocks
        if container in labelled and len(indices) > 1
    )
    adjacent_regions = set()
    for upwards in (False, True):
        is_expanding = False
        for container, indices in reversed(blocks) if upwards else blocks:
            if in_region[indices[0]]:
                is_expanding = not container.is_article
            elif container.is_article or (
                container in labelled and post_counts[container.kind] > 1
            ):
                is_expanding = False
            elif is_expanding and is_core[indices].any():
                adjacent_regions.add(container)
            elif is_menu[indices].any():
                is_expanding = False
            if upwards and any(lines[idx].headline for idx in indices):
                is_expanding = False
    return adjacent_regions


def _region_mask(lines: list[Line], regions: set[Container]) -> np.ndarray:
    """Return a mask covering each region from first to last line, including nested elements."""
    mask, last_seen = np.zeros(len(lines), bool), {}
    for idx, line in enumerate(lines):
        if line.container in regions:
            mask[last_seen.get(line.container, idx) : idx + 1] = True
            last_seen[line.container] = idx
    return mask


def _link_list_mask(lines: list[Line]) -> np.ndarray:
    """Flag runs of two or more link-only lines outside prose and article elements."""
    is_link_only = [
        line.link_chars >= len(line.text) and not line.furniture for line in lines
    ]
    is_content = [line.prose or line.container.is_article for line in lines]
    padded = np.pad(np.array(is_link_only) & ~np.array(is_content), 1)
    return padded[1:-1] & (padded[:-2] | padded[2:])
