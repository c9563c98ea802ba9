"""Main-text extraction using per-host consensus on the DOM path that contains the article.

Single-page heuristics are unreliable, for example when a short article appears next to a long teaser.
Pages from the same host share a template, so each page scores its containers and votes for the normalised
path of the best one. Spark aggregates the votes per host, and each page is then extracted from a consensus path.

Link lists and ambiguously named elements inside an article are kept, unless the host's pages repeat
their text across different articles, which identifies them as boilerplate.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from curarium.functions.sql import quote, unique_column_name
from curarium.llm.batches import add_arrow_columns, map_in_arrow_by_position
from curarium.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Block,
    Element,
    parse_page,
)
from curarium.llm.joins import MaterializedTable
from curarium.runtime.scratch import materialize

# Fraction of a child container's score added to its parent, so the parent ranks highest when text spans many children.
INHERITED_SCORE_WEIGHT = 0.5
CONTENT_BONUS = 1.5
LINK_PENALTY = 1.5
# Content elements inside boilerplate are discounted rather than excluded, in case their wrapper was misclassified.
BOILERPLATE_DISCOUNT = 0.01
GENERIC_CONTAINER_TAGS = ("div", "section")
# A path id hashes every segment. The human-readable path keeps only this many trailing segments.
MAX_DISPLAY_PATH_STEPS = 12


@dataclass(frozen=True)
class ScoredPage:
    """A parsed page with a score and a path id for each candidate article container."""

    elements: list[Element]
    blocks: list[Block]
    scores: dict[Element, float]
    path_ids: dict[Element, int]

    @classmethod
    def of(cls, html: str) -> ScoredPage:
        """Parse a page and score containers by their non-link, non-boilerplate text, weighting nested text less."""
        elements, blocks = parse_page(html)
        raw_scores: dict[Element, float] = defaultdict(float)
        for text, link_chars, element in blocks:
            raw_scores[element] += max(len(text) - LINK_PENALTY * link_chars, 0)
        scores = {}
        for element in reversed(elements):
            raw_score = raw_scores[element]
            is_container = element.tag not in TEXT_BLOCK_TAGS
            is_boilerplate = (
                element.parent and element.parent.furniture < element.furniture
            )
            if (
                element.parent
                and not is_boilerplate
                and (element.parent.in_content or not element.is_doubtful)
            ):
                raw_scores[element.parent] += (
                    raw_score * INHERITED_SCORE_WEIGHT if is_container else raw_score
                )
            if raw_score and is_container and not element.furniture:
                scores[element] = (
                    raw_score * CONTENT_BONUS if element.says_content else raw_score
                )
            elif raw_score and element.says_content and not is_boilerplate:
                scores[element] = raw_score * BOILERPLATE_DISCOUNT**element.furniture
        path_ids: dict[Element, int] = {}
        cell_counts = Counter()
        for element in elements:
            # Layout table cells rarely have a class or id, so identify them by position, which is stable.
            cell_counts[element.parent] += element.step == "td"
            segment = f"{element.step} {cell_counts[element.parent]}".encode()
            path_ids[element] = (
                xxhash.xxh3_64_intdigest(segment, path_ids.get(element.parent, 0)) >> 1
            )
        return cls(elements, blocks, scores, path_ids)

    @cached_property
    def _titled(self) -> Element | None:
        """The smallest container, other than the body, that holds both the main heading and some non-heading text."""
        visible = [
            block.element
            for block in self.blocks
            if not (block.element.furniture or block.element.is_byline)
        ]
        title = next((element for element in visible if element.tag == "h1"), None)
        with_text = {
            block.element for block in self.blocks if block.linked < len(block.text) / 2
        }
        with_text &= {element for element in visible if element.tag not in HEADING_TAGS}
        for element in reversed(self.elements):
            if element in with_text:
                with_text.add(element.parent)
        return next(
            (
                node
                for node in _iter_self_and_ancestors(title)
                if node in with_text and node.parent and node in self.scores
            ),
            None,
        )

    def _favourite(self) -> Element | None:
        """Return the highest-scoring container, preferring those marked as content.

        Tags, classes, ids and the main heading act as markers. An article whose heading is a link is treated as a teaser.
        """
        excluded = set()
        for text, link_chars, element in self.blocks:
            if (
                element.tag in HEADING_TAGS
                and element.tag != "h1"
                and link_chars >= len(text)
            ):
                excluded.update(
                    node
                    for node in islice(_iter_self_and_ancestors(element), 3)
                    if node.tag == "article"
                )
        excluded.discard(self._titled)
        for element in self.elements[1:]:
            if element.parent in excluded or (
                element.is_doubtful and not element.parent.in_content
            ):
                excluded.add(element)
        candidates = [
            node for node in self.scores if not (node.furniture or node in excluded)
        ]
        preferred = [
            node
            for node in candidates
            if node.says_content or node.in_article or node is self._titled
        ]
        articles = [node for node in preferred if node.tag == "article"]
        if len(articles) == 1:
            # With a single article, drop its ancestors and any containers without a content marker of their own.
            ancestors = set(_iter_self_and_ancestors(articles[0].parent))
            preferred = [
                node
                for node in preferred
                if node not in ancestors and (node.says_content or node is self._titled)
            ]
        return max(
            preferred or candidates or self.scores, key=self.scores.get, default=None
        )

    def best(self) -> Element | None:
        """Return the top candidate container, expanded to the enclosing article if it covers only part of it."""
        top_candidate = self._favourite()
        ancestors = [
            node
            for node in _iter_self_and_ancestors(top_candidate)
            if node.furniture == top_candidate.furniture
        ]
        if article := next((node for node in ancestors if node.tag == "article"), None):
            return article
        nearest_named = next(
            (node for node in ancestors if node.step not in GENERIC_CONTAINER_TAGS),
            top_candidate,
        )
        inner = (
            nearest_named
            if nearest_named and nearest_named.says_content
            else top_candidate
        )
        if inner is None or inner in _iter_self_and_ancestors(self._titled):
            return inner
        outer = next(
            (
                node
                for node in ancestors[ancestors.index(inner) + 1 :]
                if node.says_content or node is self._titled
            ),
            None,
        )
        return outer if outer and self._continues(outer, inner) else inner

    def _continues(self, outer: Element, inner: Element) -> bool:
        """Return whether ``outer`` extends ``inner`` with a title, a lead paragraph or siblings marked as content."""
        inner_blocks = self._blocks_in([inner])
        outer_blocks = self._article_blocks([outer])
        inner_elements = {block.element for block in inner_blocks}
        preceding_blocks = list(
            takewhile(lambda block: block.element not in inner_elements, outer_blocks)
        )
        if any(block.element.tag in HEADING_TAGS for block in preceding_blocks):
            has_lead = any(
                block.element.tag not in HEADING_TAGS for block in preceding_blocks
            )
            return outer.says_content or has_lead or not inner.says_content
        siblings = (
            node
            for node in self.scores
            if node.parent is outer and node.step != inner.step
        )
        return inner.parent is outer and any(
            node.says_content and node.furniture == inner.furniture for node in siblings
        )

    def _blocks_in(self, containers: Sequence[Element]) -> list[Block]:
        subtree = set(containers)
        for element in self.elements:
            if (
                element.parent in subtree
                and element.parent.furniture == element.furniture
            ):
                subtree.add(element)
        return [
            block
            for block in self.blocks
            if block.element in subtree and not block.element.is_byline
        ]

    def at(self, ranked_path_ids: Sequence[int]) -> list[Element]:
        """Return the containers on the first matching path. Those with no class or id are filtered by ``_with_prose``."""
        for path_id in ranked_path_ids:
            matches = [
                element
                for element in self.elements[1:]
                if self.path_ids[element] == path_id
            ]
            # An empty container still matches if it is marked as content: the page then has no article.
            matches = [
                node
                for node in matches
                if node in self.scores or (node.says_content and not node.furniture)
            ]
            if matches and matches[0].step == matches[0].tag:
                return self._with_prose(matches) if len(matches) > 1 else matches
            if matches:
                return matches
        return []

    def _with_prose(self, containers: Sequence[Element]) -> list[Element]:
        """Keep the best container on a path and all others that are neither boilerplate nor mostly links, in order."""
        container_by_element = {container: container for container in containers}
        for element in self.elements:
            if element.parent in container_by_element:
                container_by_element[element] = container_by_element[element.parent]
        text_scores = Counter()
        for text, link_chars, element in self._blocks_in(containers):
            text_scores[container_by_element[element]] += (
                len(text) - LINK_PENALTY * link_chars
            )
        best = max(containers, key=lambda node: self.scores.get(node, 0))
        return [
            node
            for node in containers
            if node is best
            or (text_scores[node] > 0 and node.furniture <= best.furniture)
        ]

    def own_choice(self) -> list[Element]:
        """Return the containers on this page's own best path, without using host consensus."""
        best = self.best()
        return (self.at([self.path_ids[best]]) or [best]) if best else []

    def _doubtful_parts(self, containers: Sequence[Element]) -> dict[Element, Element]:
        """Map the containers' descendants to their nearest ambiguous section (link list or ambiguously named element)."""
        subtree, section_by_element = set(containers), {}
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
                if element.is_doubtful or element.is_link_list:
                    section_by_element[element] = element
                elif element.parent in section_by_element:
                    section_by_element[element] = section_by_element[element.parent]
        return section_by_element

    def marks(self, containers: Sequence[Element]) -> dict[Element, int]:
        """Fingerprint each ambiguous section by its path and text, so that repeats can be detected across pages."""
        section_by_element = self._doubtful_parts(containers)
        fingerprints = {}
        for block in self._blocks_in(containers) if section_by_element else ():
            if section := section_by_element.get(block.element):
                fingerprints[section] = (
                    xxhash.xxh3_64_intdigest(
                        block.text.encode(),
                        fingerprints.get(section, self.path_ids[section]),
                    )
                    >> 1
                )
        return fingerprints

    def _article_blocks(
        self,
        containers: Sequence[Element],
        boilerplate_fingerprints: Collection[int] = (),
    ) -> list[Block]:
        """Return the containers' blocks, filtering out likely boilerplate.

        Ambiguous sections are dropped if the container is the body or their fingerprint is known boilerplate.
        Link lists are also dropped if they precede the text, or if they or their parent are ambiguously named.
        """
        section_by_element = self._doubtful_parts(containers)
        article_blocks = []
        repeated_sections = (
            {
                section
                for section, fingerprint in self.marks(containers).items()
                if fingerprint in boilerplate_fingerprints
            }
            if boilerplate_fingerprints
            else ()
        )
        for block in self._blocks_in(containers):
            section = section_by_element.get(block.element)
            if section is None:
                article_blocks.append(block)
            elif containers[0].parent and section not in repeated_sections:
                is_menu = section.is_link_list and (
                    not article_blocks
                    or section.is_doubtful
                    or section.parent.is_doubtful
                )
                article_blocks += [] if is_menu else [block]
        return article_blocks

    def text_of(
        self,
        containers: Sequence[Element],
        boilerplate_fingerprints: Collection[int] = (),
    ) -> str:
        """Return the containers' text, one block per line, excluding boilerplate and sections with these fingerprints."""
        blocks = self._article_blocks(containers, boilerplate_fingerprints)
        if len(blocks) > 1 and blocks[-1].element.tag in HEADING_TAGS:
            # Drop a trailing heading that introduces boilerplate, such as a comments section.
            heading = blocks[-1].element
            next_element = next(
                iter(self.elements[self.elements.index(heading) + 1 :]), heading
            )
            if (
                next_element.parent is heading.parent
                and next_element.furniture > heading.furniture
            ):
                blocks.pop()
        return "\n".join(block.text for block in blocks)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _format_display_path(element: Element) -> str:
    return " > ".join(
        reversed(
            [node.step for node in _iter_self_and_ancestors(element)][
                :MAX_DISPLAY_PATH_STEPS
            ]
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lower-case host of a URL without ``www.``, or null if it has no host."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)",
        1,
    )
    return nullif(host, lit(""))


def find_consensus_paths(
    pages_df: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Return each host's consensus content paths as ``(host, path_id, path, votes, share, boilerplate)``.

    A path needs at least ``min_votes`` votes and at least ``min_share`` of its host's votes, so a host
    with several templates can have several paths, up to ``1 / min_share``. Pages without a host or
    without text do not vote. Only counts are shuffled, after partial aggregation within each task.

    ``boilerplate`` holds the fingerprints of ambiguous sections repeated on most of a path's pages
    even though the pages' texts differ.
    """

    def compute_vote(page: ScoredPage) -> tuple:
        if (best := page.best()) is None:
            return None, None, [], 0
        fingerprints = sorted(set(page.marks([best]).values()))
        text_id = (
            xxhash.xxh3_64_intdigest(page.text_of([best]).encode()) >> 1
            if fingerprints
            else 0
        )
        return (
            page.path_ids[best],
            _format_display_path(best),
            [None, *fingerprints],
            text_id,
        )

    def compute_batch_votes(html_batch: pa.Array) -> tuple:
        return tuple(
            zip(
                *(
                    compute_vote(ScoredPage.of(page_html))
                    for page_html in html_batch.to_pylist()
                ),
                strict=True,
            )
        )

    with_host_df = pages_df.select(
        extract_host(col(quote(url))).alias("host"), col(quote(html)).alias("html")
    )
    vote_schema = "path_id bigint, path string, marks array<bigint>, text_id bigint"
    votes_df = add_arrow_columns(
        with_host_df.filter("host IS NOT NULL"),
        col("html"),
        compute_batch_votes,
        vote_schema,
    )
    all_counts_df = (
        votes_df.withColumn("mark", explode("marks"))
        .groupBy("host", "path_id", "path", "mark")
        .agg(
            count("*").alias("votes"),
            (F.min("text_id") != F.max("text_id")).alias("texts_differ"),
        )
    )
    # Every vote includes a null fingerprint, so rows with a null ``mark`` count the votes for the path itself.
    counts_df = materialize(
        all_counts_df.filter(f"mark IS NULL OR (texts_differ AND votes >= {min_votes})")
    )
    host_totals = MaterializedTable.of(
        counts_df.filter("mark IS NULL")
        .groupBy("host")
        .agg(F.sum("votes").alias("total"))
    )
    candidates_df = host_totals.attach(
        counts_df.filter(col("votes") >= min_votes),
        ["host"],
        spread_by=["path_id", "mark"],
    )
    # Bounds the collect_list below: at most 2 * (sections per page) / ``min_share`` fingerprints are this frequent.
    frequent_df = candidates_df.filter(col("votes") / col("total") >= min_share / 2)
    path_votes_df = frequent_df.groupBy("host", "path_id", "path", "total").agg(
        expr("max(IF(mark IS NULL, votes, NULL)) AS votes"),
        expr(
            "collect_list(IF(mark IS NULL, NULL, struct(mark, votes AS pages))) AS repeats"
        ),
    )
    boilerplate_expr = (
        "sort_array(filter(repeats, one -> 2 * one.pages > votes).mark) AS boilerplate"
    )
    shares_df = path_votes_df.selectExpr(
        "host", "path_id", "path", "votes", "votes / total AS share", boilerplate_expr
    )
    return shares_df.filter(col("share") >= min_share)


def extract_main_text(
    pages_df: DataFrame,
    paths_df: DataFrame | None = None,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Replace the ``html`` column with each page's main ``text``, ``content_path`` and ``by_consensus``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms and
    reader comments. It has one block per line, with character references decoded and whitespace collapsed.

    Each input row produces one output row, including duplicates. Null or empty HTML produces empty text and
    a null path. A page with no host, or matching none of its host's consensus paths, falls back to its own
    best path and has ``by_consensus`` set to false. Ties between paths are broken by path id. Other columns
    pass through, unless they share a name with an output column and are overwritten. Empty input produces
    empty output. Each page is parsed in full, using about 30 times its size in memory.

    Args:
        paths_df: The output of :func:`find_consensus_paths`, for example from an earlier crawl. Computed
            from ``pages_df`` by default.
    """
    result_schema = StructType.fromDDL(
        "text string, content_path string, by_consensus boolean"
    )
    passthrough_fields = [
        field
        for field in pages_df.schema
        if field.name != html and field.name.lower() not in result_schema.names
    ]

    def extract_page(page_html: str | None, consensus_paths: list[dict] | None) -> dict:
        page = ScoredPage.of(page_html or "")
        consensus_containers = page.at(
            [entry["path_id"] for entry in consensus_paths or ()]
        )
        boilerplate_fingerprints = {
            fingerprint
            for entry in consensus_paths or ()
            for fingerprint in entry["boilerplate"]
        }
        containers = consensus_containers or page.own_choice()
        path = _format_display_path(containers[0]) if containers else None
        return {
            "text": page.text_of(containers, boilerplate_fingerprints),
            "content_path": path,
            "by_consensus": bool(consensus_containers),
        }

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "text": pa.string(),
                "content_path": pa.string(),
                "by_consensus": pa.bool_(),
            }
        )
        for batch in batches:
            for start in range(0, len(batch), 256):
                *passthrough_arrays, html_array, paths_array = batch.slice(
                    start, 256
                ).columns
                extracted = pa.RecordBatch.from_pylist(
                    list(
                        map(
                            extract_page,
                            html_array.to_pylist(),
                            paths_array.to_pylist(),
                        )
                    ),
                    schema,
                )
                yield pa.record_batch(
                    [*passthrough_arrays, *extracted.columns],
                    [*(field.name for field in passthrough_fields), *schema.names],
                )

    paths_df = (
        find_consensus_paths(pages_df, html=html, url=url)
        if paths_df is None
        else paths_df
    )
    ranked_paths = sort_array(
        collect_list(struct(-col("votes"), "path_id", "boilerplate"))
    )
    host_col, paths_col = (
        unique_column_name(prefix, pages_df.columns)
        for prefix in ("_page_host", "_winning_paths")
    )
    paths_by_host = MaterializedTable.of(
        paths_df.groupBy("host").agg(ranked_paths).toDF(host_col, paths_col)
    )
    with_host_df = pages_df.withColumn(host_col, extract_host(col(quote(url))))
    joined_df = paths_by_host.attach(with_host_df, [host_col], spread_by=[url, html])
    columns = [
        *(quote(field.name) for field in passthrough_fields),
        col(quote(html)).cast("string"),
        paths_col,
    ]
    return map_in_arrow_by_position(
        joined_df.select(*columns),
        extract_batches,
        StructType([*passthrough_fields, *result_schema]),
    )
