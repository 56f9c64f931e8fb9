"""Extract the main text of web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013). An article's paragraphs
share a tag path with a lot of text and punctuation, both in total and per block, while the paths of
menus and teasers have little. For each page:

1. *Aggregate* text length and punctuation count per path, excluding link text.
2. *Fuse* the two totals and the two per-block ratios into one score, their geometric mean. Totals
   are down-weighted when spread over many containers, as with reader comments. Explicit boilerplate
   is excluded, and text outside the article element or the title region is penalized.
3. *Smooth* the scores over the path tree, boosting headings, lists and quotes among high-scoring
   paragraphs without boosting neighbouring regions.
4. *Threshold* the paths at a fraction of the highest score.

Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from forecourt.llm.documents import with_struct_fields
from forecourt.llm.html_blocks import (
    HEADINGS,
    TEXT_TAGS,
    Block,
    Page,
    TagPath,
    parse_page,
)
from forecourt.llm.tasks import text_bytes, make_text_udf

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؟।、。，；：！？]")


@dataclass(frozen=True)
class PathRules:
    """Parameters for propagating scores between paths and classifying paths as content.

    Attributes:
        threshold: Fraction of the page's highest score that a content path must reach.
        text_step: Decay factor for propagation through a paragraph, list or table element.
        plain_step: Decay factor for propagation down into a region without a class or id.
        region_step: Decay factor for propagation into any other region, or out of a region.
        outside_article: Multiplier for text outside ``article`` or ``main``, if the page has one.
        away_from_title: Multiplier for text outside the region headed by the ``h1``.
        max_link_share: Maximum link density. Paths above it are treated as menus.
    """

    threshold: float = 0.5
    text_step: float = 0.92
    plain_step: float = 0.8
    region_step: float = 0.45
    outside_article: float = 0.2
    away_from_title: float = 0.35
    max_link_share: float = 0.6


def extract_main_text(pages: DataFrame, rules: PathRules = PathRules()) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by blank lines, and its ``n_chars``.

    Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full,
    regardless of length or nesting depth. Paths with equal scores are kept or dropped together, and
    each row is processed independently.
    """

    def extract(html: bytes) -> tuple[str, int]:
        text = extract_page_text(html.decode(errors="replace"), rules)
        return text, len(text)

    extract_udf = make_text_udf("text string, n_chars long", extract)
    return with_struct_fields(pages, extract_udf(text_bytes("html")))


def extract_page_text(html: str, rules: PathRules = PathRules()) -> str:
    """Extract the main text of one page."""
    page = parse_page(html)
    boilerplate_paths = _find_boilerplate_paths(page)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if block.path not in boilerplate_paths:
            blocks_by_path[block.path].append(block)

    scores = {
        path: _fused_score(path, blocks, rules)
        for path, blocks in blocks_by_path.items()
    }
    scores = {path: score for path, score in scores.items() if score}
    if any(path.in_article for path in scores):
        for path in scores:
            scores[path] *= 1 if path.in_article else rules.outside_article
    for path in scores.keys() - _find_title_region(page.paths, scores, rules):
        scores[path] *= rules.away_from_title
    smoothed = _smooth_scores(page.paths, scores, rules)
    min_score = rules.threshold * max(scores.values(), default=0)

    blocks = [block for block in page.blocks if block.path in scores]
    content_paths = {path for path in scores if smoothed[path] >= min_score}
    content_paths |= _find_heading_paths(blocks, content_paths)
    return "\n\n".join(block.text for block in blocks if block.path in content_paths)


def _find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return paths within boilerplate, exempting wrappers that contain the title and most text."""
    char_counts: Counter[TagPath] = Counter()
    for block in page.blocks:
        char_counts[block.path] += len(block.text) - block.link_chars
    paths_with_title = {path for path in page.paths if path.tag in ("h1", "main")}
    for path in reversed(page.paths[1:]):
        char_counts[path.parent] += char_counts[path]
        if path in paths_with_title:
            paths_with_title.add(path.parent)

    boilerplate_paths = set()
    for path in page.paths:
        is_wrapper = (
            path in paths_with_title
            and 2 * char_counts[path] > char_counts[page.paths[0]]
        )
        if path.parent in boilerplate_paths or (path.is_furniture and not is_wrapper):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _fused_score(path: TagPath, blocks: list[Block], rules: PathRules) -> float:
    total_chars = sum(len(block.text) for block in blocks)
    link_chars = 0 if path.tag == "h1" else sum(block.link_chars for block in blocks)
    if link_chars > rules.max_link_share * total_chars:
        return 0.0
    text_length = total_chars - link_chars
    punctuation_count = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    container_penalty = math.sqrt((path.parent or path).elements)
    totals = (text_length / container_penalty) * (
        1 + punctuation_count / container_penalty
    )
    ratios = (text_length / len(blocks)) * (1 + punctuation_count / len(blocks))
    return (totals * ratios) ** 0.25


def _find_title_region(
    paths: list[TagPath], scores: dict[TagPath, float], rules: PathRules
) -> set[TagPath]:
    """Return the smallest subtree containing the title and sufficiently high-scoring body text."""
    titles = [path for path in scores if path.tag == "h1"]
    subtree_max = {
        path: 0.0 if path.tag in HEADINGS else scores.get(path, 0.0) for path in paths
    }
    for path in reversed(paths[1:]):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    region_root = max(titles, key=scores.get).parent if titles else paths[0]
    while subtree_max[region_root] < rules.away_from_title * subtree_max[paths[0]]:
        region_root = region_root.parent

    region = {region_root}
    for path in paths:
        if path.parent in region:
            region.add(path)
    return region


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float], rules: PathRules
) -> dict[TagPath, float]:
    """Propagate decayed scores up and then down the tree, keeping the maximum for each path."""
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        is_paragraph = path.tag in TEXT_TAGS or (path in scores and path.elements > 1)
        decay = rules.text_step if is_paragraph else rules.region_step
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in paths[1:]:
        is_plain = not path.is_named and path.parent is not paths[0]
        decay = rules.plain_step if is_plain else rules.region_step
        decay = rules.text_step if path.tag in TEXT_TAGS else decay
        smoothed[path] = max(smoothed[path], decay * smoothed[path.parent])
    return smoothed


def _find_heading_paths(
    blocks: list[Block], content_paths: set[TagPath]
) -> set[TagPath]:
    """Return the paths of headings that introduce content, even from outside its region."""
    return {
        block.path
        for block, next_block in pairwise(blocks)
        if block.path.tag in HEADINGS
        and (
            next_block.path in content_paths
            or (block.path.tag == "h1" and block.path.in_article)
        )
        and block.path.in_article == next_block.path.in_article
    }
