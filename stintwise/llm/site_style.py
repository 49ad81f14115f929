"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree, stored as a table with one row per node. A
node's *presentation* importance is the entropy of its layouts across pages, and its *content*
importance is one minus the entropy of its text blocks' distribution across pages. A template has
the same layout and text on every page, so it scores low on both. Low-importance branches are pruned
from each page, and the smallest branch containing all important text is taken as the article.

Reader comments vary as much as articles do, and no template can be inferred for a single-page host,
so markup hints are used as well. They down-weight elements marked as boilerplate and anything
outside the element marked as content. Hints never increase importance and can be disabled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, chain
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stintwise.llm.batches import iter_rows
from stintwise.llm.groups import salt, with_group_aggregates
from stintwise.llm.page_outline import (
    ARTICLE,
    BRANCH,
    CELL,
    FURNITURE,
    HEADLINE,
    MAIN,
    NAMED,
    SUSPECT,
    TEXT,
    Block,
    Node,
    outline,
)
from stintwise.llm.stages import StagingWorkspace, limit_arrow_batches
from stintwise.sources.scratch import checkpointed

# A branch is pruned if its importance relative to the page-specific content is below
# MIN_IMPORTANCE, or if the fraction of its text in links exceeds MAX_LINK_DENSITY.
MIN_IMPORTANCE = 0.6
MAX_LINK_DENSITY = 0.7
# Each additional layout of a node shifts weight from its descendants to its own presentation.
_ATTENUATION = 0.9
# Importance multipliers for branches marked as boilerplate or outside the marked content.
_MARKUP_WEIGHTS = {FURNITURE: 0.1, NAMED: 0.1, SUSPECT: 0.7}
_OUTSIDE_WEIGHT = 0.2
# Baseline importance, even for template text, so a site of duplicate pages keeps its article.
_LOW_IMPORTANCE_RATIO = 0.3

_PAGES_PER_BATCH = 512
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "nodes": pa.list_(pa.struct(dict.fromkeys(Node._fields, pa.int64()))),
        "blocks": pa.list_(
            pa.struct(zip(Block._fields, [pa.int32(), pa.string(), pa.int64()]))
        ),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE, use_markup: bool = True
) -> DataFrame:
    """Extract the main text from pages with ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text has one article block per line,
    with whitespace collapsed. Null or empty HTML and pages without an article yield empty text.
    Malformed HTML is parsed on a best-effort basis, and long pages are not truncated. A page
    without a host is scored on its own. Duplicate pages each get a row but count once in the tree.
    Other columns are ignored, and empty input returns no rows.

    If ``use_markup`` is false, tags and names such as ``article`` or ``sidebar`` are ignored.
    Boilerplate with many text variants then needs a higher ``min_importance``.
    """
    html = coalesce("html", lit(""))
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    outlines = (
        pages.select(
            col("page_id").cast("long"), "url", coalesce(host, md5(html)), html
        )
        .toDF("page_id", "url", "site", "html")
        .mapInArrow(_outline_pages, from_arrow_schema(_OUTLINE_SCHEMA))
        .withColumn("layout", struct(xxhash64("nodes.key"), salt("page_id")))
    )
    limit_arrow_batches(pages.sparkSession)
    # Reading the pages twice is cheaper than materialising their text between passes.
    with StagingWorkspace(pages.sparkSession) as stages:
        features = array_distinct(transform("blocks", _block_feature)).alias("features")
        page_features = stages.keep(outlines.select("layout", "nodes", features))
        importance = struct("key", "layouts", "presentation", "content")
        importance_by_layout = (
            page_features.select("layout", explode("nodes.key").alias("key"))
            .distinct()
            .join(build_style_tree(page_features).hint("merge"), "key")
            .groupBy("layout")
            .agg(collect_list(importance).alias("importance"))
        )
        importance_by_layout = checkpointed(stages.keep(importance_by_layout))
    prune = partial(_prune_pages, min_importance, use_markup)
    return (
        outlines.join(importance_by_layout.hint("merge"), "layout", "left")
        .select("page_id", "url", "nodes", "blocks", "importance")
        .mapInArrow(prune, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def build_style_tree(page_features: DataFrame) -> DataFrame:
    """Compute the layout count and both importance scores for nodes on multiple distinct pages."""
    pages = page_features.select("nodes", "features").distinct()
    count = col("count")
    presentation = (
        pages.select(col("nodes")[0]["key"].alias("root"), inline("nodes"))
        .groupBy("root", "key", "style")
        .count()
        .groupBy("root", "key")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("layouts"),
            (F.sum(count * log(count)) / F.sum(count)).alias("style_repeats"),
        )
        .where(col("pages") > 1)
    )
    weight = count * col("length")
    content = (
        pages.select(inline("features"))
        .groupBy("key", "wording", "length")
        .count()
        .groupBy("key")
        .agg((F.sum(weight * log(count)) / F.sum(weight)).alias("text_repeats"))
    )
    # Normalise by the site's page count, or a few copies of an article would look like a template.
    with_site_size = with_group_aggregates(
        presentation, ["root"], {"site": F.max("pages")}, spread_by=["key"]
    )
    return with_site_size.join(content.hint("merge"), "key", "left").select(
        "key",
        "layouts",
        (1 - try_divide("style_repeats", log("pages"))).alias("presentation"),
        (1 - try_divide("text_repeats", log("site"))).alias("content"),
    )


def _block_feature(block: Column) -> Column:
    """Build a block's feature struct, normalising digits to ignore changing dates and counters."""
    normalised = regexp_replace(block["text"], "[0-9]+", "0")
    key = col("nodes")[block["node"]]["key"]
    return struct(
        key.alias("key"),
        xxhash64(normalised).alias("wording"),
        F.length(normalised).alias("length"),
    )


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in batched(iter_rows(batches), _PAGES_PER_BATCH):
        ids, urls, sites, html_sources = zip(*pages)
        nodes, blocks = zip(*map(outline, sites, html_sources))
        yield pa.record_batch([ids, urls, nodes, blocks], schema=_OUTLINE_SCHEMA)


def _prune_pages(
    min_importance: float, use_markup: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["nodes"], batch["blocks"], batch["importance"])
        texts = [
            _extract_page_text(
                [
                    Node(**node) if use_markup else _strip_markup_hints(Node(**node))
                    for node in nodes.as_py()
                ],
                [Block(**block) for block in blocks.as_py()],
                {row["key"]: row for row in importance.as_py() or ()},
                min_importance,
            )
            for nodes, blocks, importance in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _strip_markup_hints(node: Node) -> Node:
    return node if node.kind in (TEXT, HEADLINE, CELL) else node._replace(kind=BRANCH)


def _extract_page_text(
    nodes: Sequence[Node],
    blocks: Sequence[Block],
    tree: Mapping[int, dict],
    min_importance: float,
) -> str:
    # Nodes missing from the tree were not seen on multiple pages, so treat them as page-specific.
    content_scores = {
        node: tree.get(nodes[node].key, {}).get("content", 1) for node, _, _ in blocks
    }
    weights = _markup_weights(nodes, blocks, content_scores)
    important, unimportant = _classify_nodes(
        nodes, blocks, tree, content_scores, weights, min_importance
    )
    pruned = _collect_subtree_nodes(nodes, unimportant)
    blocks = [block for block in blocks if block.node not in pruned]
    full_weight_nodes = {i for i in important if weights[i] == 1}
    article = _collect_subtree_nodes(
        nodes,
        {_find_lowest_common_branch(nodes, blocks, full_weight_nodes or important)},
    )
    retained = (
        important | {i for i in article if weights[i] > _OUTSIDE_WEIGHT}
    ) & article
    return "\n".join(block.text for block in blocks if block.node in retained)


def _classify_nodes(
    nodes: Sequence[Node],
    blocks: Sequence[Block],
    tree: Mapping[int, dict],
    content_scores: Mapping[int, float],
    weights: Sequence[float],
    min_importance: float,
) -> tuple[set[int], set[int]]:
    """Return the nodes that contain important text and the branches to prune.

    Link lists and branches that score well below the page's content are pruned. A branch's
    composite importance is the mean weighted content importance of its text, which high
    presentation importance can increase.
    """
    text_lengths = [0] * len(nodes)
    link_lengths = [0] * len(nodes)
    for block in blocks:
        text_lengths[block.node] += len(block.text)
        link_lengths[block.node] += block.linked
    text_scores = {
        i: (score + _LOW_IMPORTANCE_RATIO) * weights[i]
        for i, score in content_scores.items()
    }
    score_sums = [
        text_scores.get(i, 0) * length for i, length in enumerate(text_lengths)
    ]
    # Weight the mean by importance so that large amounts of template text do not lower it.
    mean_weights = {
        i: text_lengths[i] * (content_scores[i] + 1e-6)
        for i in content_scores
        if weights[i] == 1
    }
    threshold = min_importance * (
        fmean([text_scores[i] for i in mean_weights], mean_weights.values())
        if mean_weights
        else 1
    )
    is_branch = _flag_branches(nodes)
    link_lists = set()
    for i in range(len(nodes) - 1, 0, -1):
        if is_branch[i] and link_lengths[i] > MAX_LINK_DENSITY * text_lengths[i]:
            link_lists.add(i)
            continue
        if style_node := tree.get(nodes[i].key):
            presentation_score = (
                style_node["presentation"] * weights[i] * text_lengths[i]
            )
            score_sums[i] += (1 - _ATTENUATION ** style_node["layouts"]) * max(
                presentation_score - score_sums[i], 0
            )
        for totals in (text_lengths, link_lengths, score_sums):
            totals[nodes[i].parent] += totals[i]
    # Keep a wrapper that contains important text, even if template text lowers its score.
    important = {i for i, score in text_scores.items() if score >= threshold}
    n_important = _sum_subtrees(nodes, ((i, 1) for i in important))
    low_scoring = (
        i
        for i, length in enumerate(text_lengths)
        if score_sums[i] < threshold * length and not n_important[i]
    )
    return important, link_lists | {i for i in low_scoring if is_branch[i]}


def _flag_branches(nodes: Sequence[Node]) -> list[bool]:
    """Flag the nodes that can be pruned independently.

    Paragraphs are kept or pruned with their enclosing branch. So are data table cells, which often
    repeat across pages. Unlike layout table cells, they contain no nested blocks.
    """
    parents = {node.parent for node in nodes}
    layout_rows = {node.parent for i, node in enumerate(nodes) if i in parents}
    return [
        (
            node.parent in layout_rows
            if node.kind == CELL
            else node.kind not in (TEXT, HEADLINE)
        )
        for node in nodes
    ]


def _markup_weights(
    nodes: Sequence[Node], blocks: Sequence[Block], content_scores: Mapping[int, float]
) -> list[float]:
    """Compute each node's importance multiplier from markup hints."""
    prose_scores = _compute_prose_scores(
        nodes, blocks, dict.fromkeys(content_scores, 1)
    )
    title_flags = ((i, node.kind in (HEADLINE, MAIN)) for i, node in enumerate(nodes))
    title_counts = _sum_subtrees(nodes, title_flags)
    weights = [1.0] * len(nodes)
    for i, node in enumerate(nodes):
        wraps_page = (
            node.kind != FURNITURE
            and title_counts[i]
            and 2 * prose_scores[i] > prose_scores[0]
        )
        weight = 1 if wraps_page else _MARKUP_WEIGHTS.get(node.kind, 1)
        weights[i] = min(weights[node.parent], weight)
    candidate_blocks = [
        block for block in blocks if weights[block.node] > _OUTSIDE_WEIGHT
    ]
    content_nodes = _collect_subtree_nodes(
        nodes, _find_marked_content(nodes, candidate_blocks, content_scores)
    )
    return [
        weight * (1 if i in content_nodes else _OUTSIDE_WEIGHT)
        for i, weight in enumerate(weights)
    ]


def _find_marked_content(
    nodes: Sequence[Node], blocks: Sequence[Block], content_scores: Mapping[int, float]
) -> set[int]:
    """Return the elements marked up as content, falling back to the page root.

    Sibling articles are treated as one. A markup hint is trusted if it covers most of the
    importance-weighted prose, or if it contains the headline and no main element outweighs it.
    """
    headlines = {node for node, _, _ in blocks if nodes[node].kind == HEADLINE}
    headline_counts = _sum_subtrees(nodes, ((i, 1) for i in headlines))
    prose_scores = _compute_prose_scores(nodes, blocks, content_scores)
    candidates = {ARTICLE: defaultdict(set), MAIN: defaultdict(set)}
    for i, node in enumerate(nodes):
        if node.kind in candidates:
            candidates[node.kind][node.parent].add(i)

    def score_group(siblings: set[int]) -> tuple[bool, float]:
        return any(headline_counts[i] for i in siblings), sum(
            prose_scores[i] for i in siblings
        )

    article, main = (
        max(candidates[kind].values(), key=score_group, default=set())
        for kind in candidates
    )
    (article_has_headline, article_score), (main_has_headline, main_score) = (
        score_group(article),
        score_group(main),
    )
    if article_has_headline:
        return (
            main if main_has_headline and 2 * article_score <= main_score else article
        )
    if main_has_headline:
        return main
    if 2 * article_score > prose_scores[0]:
        return article | headlines
    return main if main_score and not headlines else {0}


def _find_lowest_common_branch(
    nodes: Sequence[Node], blocks: Sequence[Block], important: set[int]
) -> int:
    """Return the smallest branch that contains all important text."""
    prose_nodes = (
        node
        for node, text, link_length in blocks
        if link_length <= MAX_LINK_DENSITY * len(text)
    )
    headlines = (node for node, _, _ in blocks if nodes[node].kind == HEADLINE)
    n_important = _sum_subtrees(
        nodes, ((node, node in important) for node in chain(prose_nodes, headlines))
    )
    ancestor = 0
    parents = {node.parent for node in nodes}
    for i, node in enumerate(nodes):
        can_descend = (
            node.parent == ancestor and nodes[ancestor].kind != ARTICLE and i in parents
        )
        if can_descend and n_important[i] == n_important[ancestor] > 0:
            ancestor = i
    return ancestor


def _compute_prose_scores(
    nodes: Sequence[Node], blocks: Sequence[Block], content_scores: Mapping[int, float]
) -> list[float]:
    """Return each branch's importance-weighted character count, excluding links and headlines."""
    body = (block for block in blocks if nodes[block.node].kind != HEADLINE)
    scores = (
        (i, (len(text) - link_length) * (content_scores[i] + _LOW_IMPORTANCE_RATIO))
        for i, text, link_length in body
    )
    return _sum_subtrees(nodes, scores)


def _sum_subtrees(
    nodes: Sequence[Node], node_values: Iterable[tuple[int, float]]
) -> list[float]:
    """Sum the given values over each node and its descendants."""
    sums = [0] * len(nodes)
    for i, value in node_values:
        sums[i] += value
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _collect_subtree_nodes(nodes: Sequence[Node], roots: set[int]) -> set[int]:
    """Return ``roots`` and all their descendants."""
    subtree_nodes = set(roots)
    for i, node in enumerate(nodes):
        if node.parent in subtree_nodes:
            subtree_nodes.add(i)
    return subtree_nodes
