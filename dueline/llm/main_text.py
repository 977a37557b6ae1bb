"""Extract the main text of web pages using gradient-boosted trees over the DOM.

The model estimates the probability that each node contains main text, given that its parent does.
Decoding multiplies these probabilities along the path from the root, so a node never scores higher
than its ancestors, and no block is kept inside a dropped element.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.llm.boosting import Forest, fit_forest
from dueline.llm.bounded import first_rows
from dueline.llm.dom import HINT_GROUPS, TAG_GROUPS, Trees
from dueline.llm.tasks import split_batches_by_size

_HTML_BYTES_PER_BATCH = 2**20


def fit(
    labelled_pages: DataFrame,
    max_nodes: int = 100_000,
    num_trees: int = 90,
    depth: int = 5,
    seed: int = 0,
) -> Forest:
    """Train on pages with ``html`` and ground-truth main ``text``, formatted as one line per block.

    Training uses at most ``max_nodes`` nodes, sampled by a hash of their features. Nulls in either
    column are treated as empty strings. With no training nodes, the model extracts nothing.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
            nodes = _Nodes(batch["html"].to_pylist())
            main_lines = [
                set(text.split("\n")) - {""} for text in batch["text"].to_pylist()
            ]
            is_main = [
                nodes.text[i] in main_lines[page] for i, page in enumerate(nodes.page)
            ]
            contains_main = nodes.in_subtree(np.array(is_main)) > 0
            indices = nodes.choices[
                (contains_main | nodes.is_root)[nodes.parent[nodes.choices]]
            ]
            features = pa.array(list(map(bytes, nodes.features(indices))), pa.binary())
            yield pa.record_batch(
                {"features": features, "label": contains_main[indices]}
            )

    pages = labelled_pages.select("html", "text").fillna("")
    examples = pages.mapInArrow(build_examples, "features binary, label boolean")
    sample = first_rows(
        examples, max_nodes, F.xxhash64(F.lit(seed), "features"), "label"
    ).toArrow()
    feature_matrix = np.array(
        [np.frombuffer(row, np.float32) for row in sample["features"].to_pylist()]
    )
    return fit_forest(
        feature_matrix, sample["label"].to_numpy(), num_trees, depth, seed
    )


def extract_main_text(model: Forest, html: Column | str = "html") -> Column:
    """Extract each page's main text blocks in document order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Pages that are null, empty or have no main text produce an empty string.
    """

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"html": column})], "html", _HTML_BYTES_PER_BATCH
        )
        chunks = [
            pa.array(extract_main_text_batch(model, batch["html"].to_pylist()))
            for batch in batches
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return main_text(F.coalesce(html, F.lit("")))


def extract_main_text_batch(model: Forest, pages: list[str]) -> list[str]:
    """Return the main text of each page."""
    nodes = _Nodes(pages)
    logits = model.logits(nodes.features(nodes.choices))
    log_p_keep = np.zeros(len(nodes.text))
    log_p_drop = np.full(len(nodes.text), -np.inf)
    log_p_keep[nodes.choices], log_p_drop[nodes.choices] = -np.logaddexp(
        0, [-logits, logits]
    )
    # Condition on at least one child having main text, except at the root: a page may have none.
    log_p_any_child = np.log(
        -np.expm1(np.minimum(nodes.among_siblings(log_p_drop), -1e-300))
    )
    log_p_keep -= np.where(nodes.is_root[nodes.parent], 0, log_p_any_child)
    is_main = nodes.along_path(log_p_keep) > np.log(0.5) + 1e-6

    blocks_by_page = [[] for _ in pages]
    for node in np.flatnonzero(is_main & nodes.is_a("text")):
        blocks_by_page[nodes.page[node]].append(nodes.text[node])
    return ["\n".join(blocks) for blocks in blocks_by_page]


class _Nodes:
    """DOM nodes of a batch as arrays in document order, so each subtree is a contiguous range."""

    def __init__(self, pages: list[str]):
        trees = Trees(pages)
        self.text = trees.text
        self.parent, self.end, self.group, self.hints, self.linked = np.array(
            [trees.parent, trees.end, trees.group, trees.hints, trees.linked], np.int64
        )
        self.index = np.arange(len(self.text))
        self.is_root = self.parent == self.index
        self.page = np.cumsum(self.is_root) - 1
        self.root = np.flatnonzero(self.is_root)[self.page]
        # An only child of a non-root node inherits its parent's label, so it is not classified.
        has_siblings = self.among_siblings(np.ones(len(self.text))) > 1
        self.choices = np.flatnonzero(
            ~self.is_root & (has_siblings | self.is_root[self.parent])
        )

    def is_a(self, *groups: str) -> np.ndarray:
        return np.array([name in groups for name in TAG_GROUPS])[self.group]

    def is_hinted(self, *groups: str) -> np.ndarray:
        return (
            self.hints & sum(1 << list(HINT_GROUPS).index(name) for name in groups) > 0
        )

    def in_range(
        self, values: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[end] - prefix_sums[start]

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        return self.in_range(values, self.index, self.end)

    def among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, np.where(self.is_root, 0, values), len(values))

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over all children of each node's parent."""
        return self.among_children(values)[self.parent]

    def along_path(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def features(self, indices: np.ndarray) -> np.ndarray:
        """Build a matrix of language-independent features, with one row per given node."""
        return np.column_stack(
            [column[indices].astype(np.float32) for column in self._columns()]
        )

    def _columns(self) -> Iterator[np.ndarray]:
        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        node_chars = np.array(list(map(len, self.text)))
        ones = np.ones(len(self.text))
        chars = self.in_subtree(node_chars)
        non_link_chars = self.in_subtree(node_chars - self.linked)
        is_headline = self.is_a("headline")
        is_paragraph = self.is_a("paragraph")
        is_boilerplate = self.is_a("nav", "footer", "aside", "form") | self.is_hinted(
            *HINT_GROUPS.keys() - {"content", "header"}
        )
        is_content = (
            self.is_a("article", "main") | self.is_hinted("content")
        ) & ~is_boilerplate
        block_count, headline_count, content_count = map(
            self.in_subtree, (node_chars > 0, is_headline, is_content)
        )
        clean_chars = np.maximum(
            non_link_chars - self.in_subtree(is_boilerplate * non_link_chars), 0
        )

        # Tag and attribute features of the node itself.
        yield from (self.is_a(name) for name in TAG_GROUPS)
        yield from (self.is_hinted(name) for name in HINT_GROUPS)
        yield from (is_boilerplate, is_content)

        # Subtree size and density features.
        yield from (
            chars,
            block_count,
            headline_count,
            content_count,
            self.among_children(is_paragraph),
        )
        yield from (
            safe_divide(non_link_chars, chars),
            safe_divide(clean_chars, chars),
            safe_divide(non_link_chars, block_count),
        )
        yield safe_divide(self.end - self.index, block_count)
        yield safe_divide(self.in_subtree(is_paragraph * chars), chars)
        yield safe_divide(self.among_children((block_count == 1) * chars), chars)

        # Features relative to the node's siblings.
        yield from (
            safe_divide(size, size[self.parent])
            for size in (non_link_chars, clean_chars)
        )
        yield from map(
            self.among_siblings, (ones, is_headline, (headline_count > 0) * block_count)
        )
        yield self.among_siblings(is_paragraph) - is_paragraph
        yield self.among_siblings(content_count) - content_count
        yield safe_divide(
            self.among_siblings((block_count == 1) * clean_chars),
            clean_chars[self.parent],
        )
        for start, end in (
            (self.parent, self.index),
            (self.end, self.end[self.parent]),
        ):
            yield safe_divide(self.in_range(node_chars, start, end), chars[self.parent])
            yield self.in_range(is_headline, start, end)

        # Position and context within the page.
        yield from (
            self.along_path(values)[self.parent] for values in (ones, is_content)
        )
        yield from (
            safe_divide(size, size[self.root]) for size in (non_link_chars, clean_chars)
        )
        yield from (
            safe_divide(non_link_chars, chars)[self.parent],
            safe_divide(chars[self.parent], chars[self.root]),
        )
        yield from (self.group[self.parent], headline_count[self.root])
