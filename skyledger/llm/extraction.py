"""Main-text extraction from web pages using text-to-tag ratios (Weninger et al., 2010).

Articles have a high text-to-tag ratio and menus a low one. Per-line ratios are smoothed and split
into a high and a low cluster. The high cluster identifies the region that contains the article,
and that region is extracted in full so that headings and one-word paragraphs are not lost.
"""

from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.columns import null_to_empty
from skyledger.llm.page_lines import HEADING_TAGS, Block, Line, parse_lines

_MAX_LINK_DENSITY = 2 / 3
# Typical upper bound on the combined length of a headline, byline and lead paragraph.
_LEAD_CHARS = 500
# Minimum length of an article body relative to its lead.
_BODY_TO_LEAD_RATIO = 3
# Comment controls (author and date, or a row of links such as "Reply") are shorter than this.
_CONTROL_CHARS = 60
_PROSE_TAGS = {"p", "pre", *HEADING_TAGS}


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add the ``text`` extracted from each page's ``html``, and its ``n_chars``, without a shuffle.

    Blocks are joined by a blank line, with character references decoded and whitespace collapsed.
    Markup may be malformed or arbitrarily nested. Null pages and pages without an article yield an
    empty string. ``sigma`` is the standard deviation of the Gaussian smoothing kernel, in lines.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html.as_py(), sigma) for html in batch], pa.string()
        )

    extracted_df = pages.withColumn(
        "text", extract.asNondeterministic()(null_to_empty("html"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines = parse_lines(html)
    ratios = np.array([_text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    non_comment_ratios = ratios * ~_detect_comment_lines(lines)
    ratios = non_comment_ratios if _has_body_text(lines, non_comment_ratios) else ratios
    density = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = (ratios > 0) & (
        density >= min(cluster_threshold(density), density[ratios > 0].max())
    )
    is_headline = _detect_headlines(lines, ratios)
    regions = _select_content_regions(
        list(compress(lines, is_dense)), list(compress(lines, is_headline))
    )
    is_selected = (ratios > 0) & [line.block.region in regions for line in lines]
    first, last = np.flatnonzero(is_selected)[[0, -1]]
    is_selected[first:last] = ratios[first:last] > 0
    # The headline and lead paragraph may precede the content region.
    if is_headline[:first].any() and not is_headline[is_selected].any():
        headline_idx = np.flatnonzero(is_headline[:first])[-1]
        is_selected[headline_idx:first] = (is_dense | is_headline)[headline_idx:first]
    return "\n\n".join(line.text for line in compress(lines, is_selected))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-cluster split of the values.

    The lower centroid is fixed at 0 so that a page without boilerplate is not split in half.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _text_to_tag_ratio(line: Line) -> float:
    """Return the number of non-link characters per tag, or 0 for boilerplate and link lists."""
    is_menu = (
        line.link_chars > _MAX_LINK_DENSITY * len(line.text)
        and line.block.tag not in _PROSE_TAGS
    )
    if line.block.is_furniture or is_menu:
        return 0.0
    return max(1, len(line.text) - line.link_chars) / max(1, line.tags)


def _has_body_text(lines: list[Line], ratios: np.ndarray) -> bool:
    return any(line.block.tag not in HEADING_TAGS for line in compress(lines, ratios))


def _detect_comment_lines(lines: list[Line]) -> np.ndarray:
    """Return a mask of user comment lines and the heading above them.

    Comments are detected by structure: siblings with the same tag and class and no heading of their
    own, each starting or ending with a short line containing a link (the author's name or "Reply").
    """

    def is_control(line: Line) -> bool:
        is_short = len(line.text) < _CONTROL_CHARS
        return is_short and line.link_chars > 0 and line.block.tag not in _PROSE_TAGS

    def is_comment(block: Block) -> bool:
        first = lines[block.first_line]
        last = lines[block.last_line]
        boundary_lines = [
            line
            for line in (first, last)
            if line.block is block or line.block.tag != "li"
        ]
        return first.block.tag not in HEADING_TAGS and any(
            map(is_control, boundary_lines)
        )

    siblings, seen = defaultdict(list), set()
    for line in lines:
        block = line.block
        while block.parent and block not in seen:
            seen.add(block)
            if block.tag in ("div", "li", "article"):
                siblings[block.parent, block.tag, block.css_class].append(block)
            block = block.parent
    comment_mask = np.zeros(len(lines), bool)
    for group in siblings.values():
        is_record_list = all(
            b.first_line < b.last_line and not b.has_headline for b in group
        )
        if len(group) > 1 and is_record_list and all(map(is_comment, group)):
            for block in group:
                comment_mask[block.first_line : block.last_line + 1] = True
            previous_idx = max(0, group[0].first_line - 1)
            comment_mask[previous_idx] |= lines[
                previous_idx
            ].block.tag in HEADING_TAGS - {"h1"}
    return comment_mask


def _detect_headlines(lines: list[Line], ratios: np.ndarray) -> np.ndarray:
    """Return a mask of ``h1`` lines, or of article/main headings if ``h1`` only names the site."""
    is_h1 = (ratios > 0) & [line.block.tag == "h1" for line in lines]
    if is_h1.any():
        return is_h1
    in_article = [line.block.region.tag in ("article", "main") for line in lines]
    is_unlinked_heading = [
        line.block.tag in HEADING_TAGS and not line.link_chars for line in lines
    ]
    return (ratios > 0) & in_article & is_unlinked_heading


def _select_content_regions(
    dense_lines: list[Line], headlines: list[Line]
) -> set[Block]:
    """Select the region with the most high-density text, plus any regions that continue it.

    The headline's region takes priority if it is an ``article`` or contains more than a lead, since
    a sidebar or comment thread can be longer than the article. Continuations are the sections under
    that headline and siblings with the same tag and class.
    """
    weights = Counter({line.block.region: 0 for line in (*headlines, *dense_lines)})
    for line in dense_lines:
        weights[line.block.region] += (
            0 if line.block.tag in HEADING_TAGS else len(line.text)
        )
    headline_regions = dict.fromkeys(line.block.region for line in headlines)
    max_lead_chars = min(_LEAD_CHARS, max(weights.values()) / _BODY_TO_LEAD_RATIO)
    preferred_regions = [
        r for r in headline_regions if r.tag == "article" or weights[r] > max_lead_chars
    ]
    best = max(preferred_regions or weights, key=weights.get)
    container = best if best in headline_regions else best.parent
    sections = {r for r in weights if r.tag == "section" and r.parent is container}
    regions = {best, *sections} if container in headline_regions else {best}
    # Blocks without a class match trivially, which is no evidence that one continues the other.
    if best.tag == "article" or (
        best in headline_regions and not best.css_class and best.tag != "section"
    ):
        return regions
    sibling_key = (best.parent, best.tag, best.css_class)
    return regions | {
        r for r in weights if (r.parent, r.tag, r.css_class) == sibling_key
    }
