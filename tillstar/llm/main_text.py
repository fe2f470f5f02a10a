"""Main text extraction from HTML using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share a tag path that is rich in text and punctuation. Both are aggregated
into per-path ratios. The ratios are smoothed over the path tree, so that nearby headings, lists and
quotes inherit weight from the paragraphs; a container's inherited weight depends on its position
and content. The ratios are then combined into one score, and blocks whose path meets a threshold
form the output text. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column

from tillstar.llm.batches import make_text_udf
from tillstar.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

THRESHOLD = 0.5
# Multiplier applied to a path's inherited weight for each level it lies outside the article.
DECAY = 0.3
# Ratio multipliers for paths marked up as article content, and for paths in a headline's scope.
DECLARED_BOOST, HEADLINE_BOOST = 30, 4
# Structural elements within an article body.
INNER_TAGS = frozenset(
    "blockquote dd dl figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Generic containers, and elements that count as article content even inside such a container.
CONTAINER_TAGS = frozenset({"center", "div", "section"})
EMBEDDED_CONTENT_TAGS = frozenset({"blockquote", "figure", "pre", "table"})
# Minimum fraction of the article's mean paragraph length for a block to count as a paragraph.
PARAGRAPH_SHARE = 0.4

_PUNCTUATION = re.compile("[.,;:!?、。，；：！？،؟।]")


def _path_to_root(path: TagPath | None) -> list[TagPath]:
    """Return a path and its ancestors, up to the root."""
    ancestors = []
    while path:
        ancestors.append(path)
        path = path.parent
    return ancestors


def _headline_scope(headline: TagPath) -> TagPath | None:
    """Return the path of the section a headline introduces, or None if it is the whole page."""
    scope = headline.parent
    while scope.parent and (
        scope.tag in ("header", "hgroup") or len(scope.children) == 1
    ):
        scope = scope.parent
    return scope if scope.parent else None


def _compute_path_ratios(
    blocks: list[Block], paths: list[TagPath]
) -> dict[TagPath, tuple[float, float]]:
    """Compute each path's non-link text and punctuation ratios, penalising scattered blocks."""
    headlines = {block.element.path for block in blocks if block.element.tag == "h1"}
    scopes = set(map(_headline_scope, headlines))
    scope_depths = Counter()
    for path in paths:
        # A site title's scope may cover everything, so the article headline's boost stacks on it.
        scope_depths[path] = min(scope_depths[path.parent] + (path in scopes), 2)
    # If all headlines are outside the article elements, those are often teasers or comments.
    is_markup_trusted = not headlines or any(path.in_article for path in headlines)
    article_boost = DECLARED_BOOST if is_markup_trusted else 1
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    ratios = {}
    for path, path_blocks in blocks_by_path.items():
        # Paragraphs share a parent, whereas teasers and comments each have their own.
        scale = 1 / math.sqrt(len({block.element.holder for block in path_blocks}))
        scale *= article_boost**path.in_article * HEADLINE_BOOST ** scope_depths[path]
        text_length = sum(len(block.text) - block.linked for block in path_blocks)
        punctuation_count = sum(
            len(_PUNCTUATION.findall(block.text)) for block in path_blocks
        )
        ratios[path] = scale * (text_length + 1), scale * (punctuation_count + 1)
    return ratios


def _find_article_path(best_path: TagPath, blocks: list[Block]) -> TagPath:
    """Find the path of the element that contains all blocks of the top-scoring path."""
    elements = {block.element for block in blocks if block.element.path is best_path}
    ancestor = best_path
    while len(elements) > 1 or ancestor.tag in INNER_TAGS:
        ancestor, elements = ancestor.parent, {element.holder for element in elements}
    return next(
        (path for path in _path_to_root(ancestor) if path.tag == "article"), ancestor
    )


def _compute_proximities(
    paths: list[TagPath], article: TagPath
) -> dict[TagPath, float]:
    """Compute article proximity: 1 inside it, decaying per level up to the common ancestor."""
    proximities = {
        path: DECAY**height for height, path in enumerate(_path_to_root(article))
    }
    for path in paths:
        proximities.setdefault(path, proximities.get(path.parent))
    return proximities


def _find_headline_index(
    block_paths: list[TagPath], best_path: TagPath, proximities: dict[TagPath, float]
) -> int | None:
    """Find the index of the last ``h1`` before the top-scoring path, if it can be the title."""
    ancestors = set(_path_to_root(best_path))
    for index in reversed(range(block_paths.index(best_path))):
        path = block_paths[index]
        if path.tag == "h1":
            if proximities[path] == 1:
                return index
            article_start = next(
                other for other in block_paths[index:] if proximities[other] == 1
            )
            is_adjacent = block_paths[index + 1] is article_start
            has_own_title = article_start.tag in HEADING_TAGS and not is_adjacent
            return (
                index
                if _headline_scope(path) in ancestors and not has_own_title
                else None
            )
    return None


def _find_containers(
    paths: list[TagPath], best_path: TagPath
) -> dict[TagPath, TagPath]:
    """Map each path inside a container that branches off the top-scoring path to that container."""
    ancestors = set(_path_to_root(best_path))
    containers = {}
    for path in paths:
        if path.parent in containers and path.tag not in EMBEDDED_CONTENT_TAGS:
            containers[path] = containers[path.parent]
        elif (
            path.parent in ancestors
            and path not in ancestors
            and path.tag in CONTAINER_TAGS
        ):
            containers[path] = path
    return containers


def _has_repeated_containers(container: TagPath, blocks: list[Block]) -> bool:
    """Check whether a container's text is mostly in repeated divs, as with comments or teasers."""
    parents_by_path = defaultdict(set)
    lengths = Counter()
    for block in blocks:
        parent = block.element.holder
        if parent.tag == "div" and container not in (parent.path, block.element.path):
            parents_by_path[parent.path].add(parent)
            lengths[parent.path] += len(block.text)
    n_repeated = sum(
        length for path, length in lengths.items() if len(parents_by_path[path]) > 1
    )
    return 2 * n_repeated > sum(len(block.text) for block in blocks)


def _compute_inherited_weights(
    blocks: list[Block], paths: list[TagPath], best_path: TagPath
) -> dict[TagPath, float]:
    """Compute the weight that each path inherits from the top-scoring path.

    The weight is the path's proximity, except in two kinds of container: those inside the article
    element but before its headline or after its body, and those outside it but between the headline
    and the end of the body. These get full weight only if they contain a paragraph or are inside an
    ``article`` tag, and zero weight if they consist of repeated items, such as a comment thread.
    """
    article = _find_article_path(best_path, blocks)
    proximities = _compute_proximities(paths, article)
    containers = _find_containers(paths, best_path)
    block_paths = [block.element.path for block in blocks]
    container_indices = defaultdict(list)
    body_indices = []
    for i, (path, block) in enumerate(zip(block_paths, blocks, strict=True)):
        if path in containers:
            container_indices[containers[path]].append(i)
        elif path is best_path or (
            proximities[path] == 1 and 2 * block.linked <= len(block.text)
        ):
            body_indices.append(i)
    headline_index = _find_headline_index(block_paths, best_path, proximities)
    article_range = range(
        body_indices[0] if headline_index is None else headline_index,
        body_indices[-1] + 1,
    )
    lengths = [len(block.text) for block in blocks if block.element.path is best_path]
    min_length = PARAGRAPH_SHARE * sum(lengths) / len(lengths)

    def compute_weight(container: TagPath) -> float:
        inner_blocks = [blocks[i] for i in container_indices[container]]
        is_inside = proximities[container] == 1
        if is_inside == any(i in article_range for i in container_indices[container]):
            return proximities[container]
        if _has_repeated_containers(container, inner_blocks):
            return 0
        has_paragraph = any(
            len(block.text) - block.linked >= min_length for block in inner_blocks
        )
        return 1 if has_paragraph or (is_inside and article.tag == "article") else DECAY

    container_weights = {
        container: compute_weight(container) for container in container_indices
    }
    weights = {
        path: container_weights.get(containers.get(path), proximities[path])
        for path in block_paths
    }
    return (
        weights
        if headline_index is None
        else weights | {block_paths[headline_index]: 1}
    )


def _drop_link_heavy_blocks(blocks: list[Block]) -> list[Block]:
    """Drop paths that are mostly links. Lists may share a path, so each is checked separately."""
    groups = [
        b.element.holder if b.element.tag == "li" else b.element.path for b in blocks
    ]
    non_link_margin = Counter()
    for block, group in zip(blocks, groups, strict=True):
        non_link_margin[group] += len(block.text) - 2 * block.linked
    return [
        block
        for block, group in zip(blocks, groups, strict=True)
        if non_link_margin[group] >= 0 or block.element.tag == "h1"
    ]


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page; see ``main_text``."""
    blocks, paths = parse_blocks(html)
    if not blocks:
        return ""
    ratios = _compute_path_ratios(blocks, paths)
    best_path = max(ratios, key=lambda path: math.prod(ratios[path]))
    inherited_weights = _compute_inherited_weights(blocks, paths, best_path)

    def score_path(path: TagPath) -> float:
        relative = (
            raw / best
            for raw, best in zip(ratios[path], ratios[best_path], strict=True)
        )
        smoothed = [(min(ratio, 1) + inherited_weights[path]) / 2 for ratio in relative]
        return math.sqrt(math.prod(smoothed))

    content_paths = {path for path in ratios if score_path(path) >= threshold}
    content_blocks = _drop_link_heavy_blocks(
        [block for block in blocks if block.element.path in content_paths]
    )
    return "\n\n".join(block.text for block in content_blocks)


def main_text(html_col: str = "html", threshold: float = THRESHOLD) -> Column:
    """Return a column of article text, without menus, sidebars, ads, forms, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line between them. Null, empty and boilerplate-only pages produce an
    empty string. Ties for the top-scoring path go to the first one on the page.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [extract_main_text(page, threshold) for page in pages.to_pylist()]
        return pa.array(texts, pa.string())

    return make_text_udf(extract_batch, "string")(html_col)
