"""The main text of pages, by a site style tree (Yi, Liu and Li, 2003).

The outlines of all pages of a host are merged by the path to each node. A node's presentation is
important if the arrangement of its children varies between pages, and its content if its text
blocks keep to few pages; both are entropies. A branch is removed if their composite is low beside
that of the page's main content.

Entropy cannot tell reader comments or rotating adverts from an article, and knows nothing of a
host with one page. So a branch that its own markup rules out (`markup`) has no importance at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from footfall.llm import arrays
from footfall.llm.frames import attach, text_or_empty
from footfall.llm.markup import PageOutline
from footfall.llm.urls import extract_host
from footfall.workspace import pin

# The paper's attenuation: with n styles, 0.9 ** n of a node's importance comes from its children.
_ATTENUATION = 0.9
_FLOAT_TOLERANCE = 1e-9

_STRUCTURE_SCHEMA = (
    "layout bigint, nodes array<struct<node bigint, parent int, ruled_out boolean>>, "
    "styles array<struct<node bigint, style bigint>>, "
    "features array<struct<node bigint, feature bigint, chars int, times int>>"
)
_KEEP_MASK_SCHEMA = "layout bigint, kept array<boolean>"
_CONTENT_SCHEMA = "layout bigint, blocks array<struct<leaf int, text string>>"


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each row: `page_id`, `url` and `text`, its remaining blocks joined by blank lines.

    A branch goes if its importance is below `threshold` times that of the main content. Character
    references are decoded, and white space within a block, `<br>` included, becomes one space.

    Null or empty html gives an empty text. A page without a host is a site of its own. Every row
    counts as a page, whatever its id; where all pages of a host are equal, only the markup decides.
    A task holds one long page whole. Other columns are ignored.
    """
    shapes = pin(
        pages.select(
            _build_outline_column(_extract_structure, _STRUCTURE_SCHEMA)
        ).select("outline.*")
    )
    layouts = shapes.select("layout", F.posexplode("nodes").alias("index", "entry"))
    places = layouts.select("layout", "index", "entry.*").distinct()
    rated = attach(places, _build_site_style_tree(shapes), ["node"], "left")
    described = F.struct("index", *rated.drop("layout", "index", "node").columns)
    trees = rated.groupBy("layout").agg(
        F.sort_array(F.collect_list(described)).alias("nodes")
    )
    # Pages with the same nodes share a verdict, so this table follows the templates, not the pages.
    verdicts = pin(
        trees.mapInArrow(partial(_prune_layouts, threshold), _KEEP_MASK_SCHEMA)
    )

    contents = pages.select(
        "page_id", "url", _build_outline_column(_extract_content, _CONTENT_SCHEMA)
    )
    judged = attach(
        contents.select("page_id", "url", "outline.*"), verdicts, ["layout"]
    )
    blocks = F.filter("blocks", lambda block: F.col("kept")[block.leaf])
    return judged.select(
        "page_id", "url", F.array_join(blocks.text, "\n\n").alias("text")
    )


def _build_site_style_tree(shapes: DataFrame) -> DataFrame:
    """By `node`: an element's `styles` and `presentation`, or a leaf's `content` and `chars`."""
    times = F.col("times")
    styled = shapes.select(F.inline("styles")).groupBy("node", "style")
    elements = styled.agg(F.count("*").alias("times")).groupBy("node")
    elements = elements.agg(
        F.sum(times).alias("pages"),
        F.count("*").alias("styles"),
        _entropy(times).alias("variety"),
    )
    features = shapes.select(F.inline("features")).groupBy("node", "feature")
    features = features.agg(
        F.sum(times * F.col("chars")).alias("mass"), _entropy(times).alias("h")
    )
    mean_entropy = F.sum(F.col("h") * F.col("mass")) / F.sum("mass")
    leaves = features.groupBy("node").agg(
        mean_entropy.alias("spread"), F.sum("mass").alias("mass")
    )

    # Entropies are taken to the base of the number of pages. What one page alone has is important.
    scale = F.log("pages")
    return elements.join(leaves, "node", "left").select(
        "node",
        "styles",
        F.coalesce(F.try_divide("variety", scale), F.lit(1.0)).alias("presentation"),
        (1 - F.coalesce(F.try_divide("spread", scale), F.lit(0.0))).alias("content"),
        F.coalesce(F.col("mass") / F.col("pages"), F.lit(0.0)).alias("chars"),
    )


def _entropy(counts: Column) -> Column:
    """The entropy of a group's counts, from two sums that can be taken before the shuffle."""
    return F.log(F.sum(counts)) - F.sum(counts * F.log(counts)) / F.sum(counts)


def _build_outline_column(
    describe: Callable[[PageOutline], tuple], schema: str
) -> Column:
    struct = StructType.fromDDL(schema)
    kind = to_arrow_type(struct)

    @F.arrow_udf(struct)
    def outlines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        named = (
            pa.record_batch(list(columns), ["host", "html"]) for columns in batches
        )
        for chunk in arrays.chunks(named, "html"):
            pages = zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
            yield pa.array(
                [describe(PageOutline(host or html, html)) for host, html in pages],
                kind,
            )

    inputs = map(F.make_valid_utf8, [extract_host("url"), text_or_empty("html")])
    # Marked as not deterministic, so that a later filter does not run it a second time.
    return outlines.asNondeterministic()(*inputs).alias("outline")


def _fingerprint(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _extract_layout(page: PageOutline) -> tuple[int, list[tuple]]:
    nodes = [(node.key, node.parent, node.ruled_out) for node in page.nodes]
    return _fingerprint(repr(nodes)), nodes


def _extract_structure(page: PageOutline) -> tuple:
    styles = [(node.key, _fingerprint(",".join(node.style))) for node in page.nodes]
    features = [
        (page.nodes[leaf].key, _fingerprint(text), len(text), times)
        for (leaf, text), times in Counter(page.blocks).items()
    ]
    return *_extract_layout(page), styles, features


def _extract_content(page: PageOutline) -> tuple:
    return _extract_layout(page)[0], [
        block for block in page.blocks if not page.nodes[block[0]].ruled_out
    ]


def _prune_layouts(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [
            _compute_keep_mask(nodes.as_py(), threshold) for nodes in batch["nodes"]
        ]
        yield batch.select(["layout"]).append_column(
            "kept", pa.array(kept, pa.list_(pa.bool_()))
        )


def _compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Which nodes of one layout lie in no branch of low composite importance."""
    count = len(nodes)
    importance = [0.0] * count
    chars = [0.0] * count
    weighted = [0.0] * count
    for index, node in reversed(list(enumerate(nodes))):
        if node["ruled_out"]:
            continue
        if node["chars"]:
            importance[index], chars[index] = node["content"], node["chars"]
        elif chars[index]:
            inherited = _ATTENUATION ** node["styles"]
            below = weighted[index] / chars[index]
            importance[index] = (1 - inherited) * node[
                "presentation"
            ] + inherited * below
        if index:
            chars[node["parent"]] += chars[index]
            weighted[node["parent"]] += chars[index] * importance[index]

    # Sheer size counts a little too, for an article that every page of a small site repeats.
    leaves = [
        index
        for index, node in enumerate(nodes)
        if node["chars"] and not node["ruled_out"]
    ]
    main = max(
        leaves, key=lambda index: chars[index] * (importance[index] + 0.1), default=0
    )
    least = threshold * importance[main] - _FLOAT_TOLERANCE
    kept = [
        not node["ruled_out"] and value >= least
        for node, value in zip(nodes, importance)
    ]
    while main >= 0:
        kept[main], main = True, nodes[main]["parent"]
    for index in range(1, count):
        kept[index] &= kept[nodes[index]["parent"]]
    return kept
