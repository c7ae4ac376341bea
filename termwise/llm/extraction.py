"""Main-text extraction using per-host wrapper induction.

Each host's pages are split into parts, and each part is aligned into a wrapper whose slots
separate links from prose. A page's main text comes from the slots of the container with the most
prose, excluding slots identified as template boilerplate from counts across the whole host.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import dropwhile, groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from termwise.llm.batches import Batches, Columns, ascii_lower, groups, map_batches
from termwise.llm.markup import PROSE_TAGS, Tag, wraps_article
from termwise.llm.wrappers import GROUP, SLOT, Position, Term, infer_wrapper
from termwise.operators.joins import broadcast_if_small
from termwise.workspace import materialize, working_tables

PAGES_PER_PART = 50

_PART_BYTES = 8 << 20
_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_ARTICLE_BOOST = 10
_MAX_LINK_DENSITY = 0.8
# A slot is boilerplate if it has at least this many distinct articles per distinct text.
_ARTICLES_PER_BOILERPLATE_TEXT = 3
# Articles can share subheadings, so a boilerplate subheading must also appear on most pages.
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_MIN_STOCK_HEADING_SHARE = 0.8

# A text block: (position, parent tag name, text).
_Block = tuple[Position, str, str]


class _SlotOccurrence(NamedTuple):
    """Hashes of a slot, its text on one page, and that page's article and headline.

    For subheading slots, ``area`` identifies the container. Containers are also recorded as
    occurrences, with no ``wording``.
    """

    slot: int
    area: int | None = None
    wording: int | None = None
    article: int | None = None
    headline: int | None = None


class _PageCandidate(NamedTuple):
    """A page's ordered (slot, text) blocks, including boilerplate. Headlines have no slot."""

    blocks: list[tuple[int | None, str]]
    sightings: list[_SlotOccurrence]

    def text(self, boilerplate_slots: set[int]) -> str:
        """Join the text of all blocks that are not in a boilerplate slot."""
        return " ".join(
            text for slot, text in self.blocks if slot not in boilerplate_slots
        )


def extract_main_text(pages: DataFrame, part_pages: int = PAGES_PER_PART) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row.

    The text is the article's blocks in page order, joined by one space, without menus, headers,
    footers, sidebars, notices, adverts, forms and reader comments. A host with over ``part_pages``
    pages or 8 MB is hash-partitioned into parts, each with its own wrapper. Boilerplate slots are
    detected across all pages of the host, so pages are shuffled and aligned twice: once to count
    and once to extract. Only hashes are stored between the passes.

    Null or empty html yields empty text. Malformed markup is repaired, and pages are never
    truncated. Pages without a url are treated as one host. Duplicate rows and rows with a null id
    are all processed. Ties in prose score go to the first container. Other columns are ignored,
    and empty input yields an empty DataFrame.
    """

    def extract(batches: Batches) -> Iterator[Columns]:
        for (host, _), chunks in groupby(_iter_parts(batches), _get_part_key):
            boilerplate_slots: set[int] = set()
            for chunk in chunks:
                boilerplate_slots.update(chunk["slot"].drop_null().to_pylist())
                part = chunk.filter(chunk["slot"].is_null())
                texts = [
                    candidate.text(boilerplate_slots)
                    for candidate in _build_page_candidates(
                        _infer_part_wrapper(part), host
                    )
                ]
                keys = {name: part[name] for name in ("page_id", "url")}
                yield keys | {"text": texts, "n_chars": [len(text) for text in texts]}

    pages_with_parts = _assign_parts(pages, part_pages)
    # Boilerplate slot rows have null html, so they sort before the pages of their part.
    rows = pages_with_parts.unionByName(
        _find_boilerplate_slots(pages_with_parts), allowMissingColumns=True
    )
    schema = "page_id long, url string, text string, n_chars long"
    return map_batches(_partition_by_part(rows), extract, schema)


def describe_wrappers(pages: DataFrame, part_pages: int = PAGES_PER_PART) -> DataFrame:
    """Return a human-readable ``wrapper`` and ``n_pages`` for each ``host`` and ``part``."""

    def describe(batches: Batches) -> Iterator[Columns]:
        for part in _iter_parts(batches):
            keys = {name: part[name][:1] for name in ("host", "part")}
            yield keys | {
                "n_pages": [len(part)],
                "wrapper": [str(_infer_part_wrapper(part))],
            }

    schema = "host string, part long, n_pages long, wrapper string"
    return map_batches(
        _partition_by_part(_assign_parts(pages, part_pages)), describe, schema
    )


def extract_wrapper_texts(wrapper: Term) -> list[str]:
    """Return the main text of each of the wrapper's source pages, treating them as a whole host."""
    candidates = _build_page_candidates(wrapper, "")
    occurrences = [
        occurrence for candidate in candidates for occurrence in candidate.sightings
    ]
    n_pages = Counter(occurrence.slot for occurrence in occurrences)
    by_slot = defaultdict(list)
    for slot, container_hash, text_hash, article_hash, headline_hash in occurrences:
        if text_hash is not None:
            by_slot[slot, container_hash].append(
                (text_hash, article_hash, headline_hash)
            )
    boilerplate_slots = {
        slot
        for (slot, container_hash), hash_rows in by_slot.items()
        if _is_boilerplate_text(
            *(len(set(hashes)) for hashes in zip(*hash_rows)),
            n_pages[slot],
            n_pages[container_hash],
        )
    }
    return [candidate.text(boilerplate_slots) for candidate in candidates]


def _is_boilerplate_text[N: (int, Column)](
    n_texts: N, n_articles: N, n_headlines: N, n_pages: N, n_container_pages: N
) -> bool | Column:
    # Reprints with a new headline and revisions with the same headline count as one article.
    min_articles = _ARTICLES_PER_BOILERPLATE_TEXT * n_texts
    is_frequent = n_pages >= _MIN_STOCK_HEADING_SHARE * n_container_pages
    return (n_articles >= min_articles) & (n_headlines >= min_articles) & is_frequent


def _find_boilerplate_slots(pages_with_parts: DataFrame) -> DataFrame:
    """Return each boilerplate ``slot`` per ``host`` and ``part``, based on host-wide counts."""

    def emit_occurrences(batches: Batches) -> Iterator[Columns]:
        for part in _iter_parts(batches):
            host, part_id = _get_part_key(part)
            if rows := [
                row
                for candidate in _build_page_candidates(_infer_part_wrapper(part), host)
                for row in candidate.sightings
            ]:
                keys = {"host": [host] * len(rows), "part": [part_id] * len(rows)}
                yield keys | dict(zip(_SlotOccurrence._fields, zip(*rows)))

    schema = "host string, part long, " + ", ".join(
        f"{name} long" for name in _SlotOccurrence._fields
    )
    hash_cols = ("wording", "article", "headline")
    with working_tables(pages_with_parts.sparkSession) as checkpoint:
        occurrences = checkpoint(
            map_batches(_partition_by_part(pages_with_parts), emit_occurrences, schema)
        )
        is_container = col("wording").isNull()
        container_counts = (
            occurrences.filter(is_container).groupBy(col("slot").alias("area")).count()
        )
        boilerplate_slots = (
            occurrences.filter(~is_container)
            .groupBy("slot", "area")
            .agg(
                count("*").alias("pages"),
                *[count_distinct(c).alias(c) for c in hash_cols],
            )
            .join(container_counts, "area", "left")
            .filter(
                _is_boilerplate_text(
                    *map(col, hash_cols), col("pages"), coalesce("count", lit(0))
                )
            )
        )
        slots = occurrences.select("slot", "host", "part").distinct()
        return materialize(slots.join(boilerplate_slots, "slot", "left_semi"))


def _build_page_candidates(wrapper: Term, host: str) -> list[_PageCandidate]:
    """Build each page's candidate from the content region of its highest-scoring container."""
    if not wrapper.pages:
        return []
    candidates: dict[int, _PageCandidate] = {}
    for path in sorted(
        _iter_container_paths([wrapper]), key=lambda path: -_prose_score(path)
    ):
        if pages := set(path[-1].pages).difference(candidates):
            container_hash = _hash_texts(
                host, *(term.tag.label for term in path if term.tag is not GROUP)
            )
            blocks = _group_blocks_by_page(_iter_content_slots(path))
            prose = _group_blocks_by_page(_iter_slots(path[-1].body, "", False))
            for page in pages:
                article = [
                    text for _, parent_tag, text in prose[page] if parent_tag != "h1"
                ]
                candidates[page] = _build_page_candidate(
                    host, container_hash, article, blocks[page]
                )
    return [candidates[page] for page in wrapper.pages]


def _build_page_candidate(
    host: str, container_hash: int, article: list[str], blocks: list[_Block]
) -> _PageCandidate:
    candidate = _PageCandidate([], [_SlotOccurrence(container_hash)] if article else [])
    texts_by_slot = defaultdict(list)
    for position, parent_tag, text in blocks:
        slot = None
        if parent_tag != "h1":
            heading_container = container_hash if parent_tag in _SUBHEADINGS else None
            slot = _hash_texts(host, str(heading_container), position.path())
            texts_by_slot[slot, heading_container].append(text)
        candidate.blocks.append((slot, text))
    headline = [text for _, parent_tag, text in blocks if parent_tag == "h1"]
    page_hashes = _hash_texts(*article), _hash_texts(*(headline or article))
    candidate.sightings.extend(
        _SlotOccurrence(*key, _hash_texts(*texts), *page_hashes)
        for key, texts in texts_by_slot.items()
    )
    return candidate


def _hash_texts(*texts: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest("\n".join(texts).encode()), signed=True)


def _assign_parts(pages: DataFrame, part_pages: int) -> DataFrame:
    url, html = (make_valid_utf8(col(name).cast("string")) for name in ("url", "html"))
    pages = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        coalesce(html, lit("")).alias("html"),
        coalesce(ascii_lower(regexp_extract(url, _HOST_PATTERN, 1)), lit("")).alias(
            "host"
        ),
    )
    n_parts = greatest(
        count("*") / part_pages, F.sum(octet_length("html")) / _PART_BYTES
    )
    hosts = pages.groupBy("host").agg(ceil(n_parts).alias("n_parts"))
    large_hosts = broadcast_if_small(materialize(hosts.filter(col("n_parts") > 1)))
    part = pmod(xxhash64("page_id", "url", "html"), coalesce("n_parts", lit(1)))
    joined = pages.join(large_hosts, "host", "left")
    return joined.select("host", part.alias("part"), "page_id", "url", "html")


def _partition_by_part(df: DataFrame) -> DataFrame:
    partitioned = df.repartition("host", "part")
    return partitioned.sortWithinPartitions("host", "part", "page_id", "url", "html")


def _get_part_key(part: pa.RecordBatch) -> tuple[str, int]:
    return part["host"][0].as_py(), part["part"][0].as_py()


def _iter_parts(batches: Batches) -> Batches:
    # Duplicate rows hash to the same part, so only this size limit splits up a large set of them.
    return groups(batches, "host", "part", max_bytes=2 * _PART_BYTES)


def _infer_part_wrapper(part: pa.RecordBatch) -> Term:
    return infer_wrapper(part["html"].to_pylist())


def _is_boilerplate_element(term: Term) -> bool:
    """Return whether an element is marked as boilerplate and does not just wrap the article."""
    if not term.tag.is_furniture:
        return False
    return not wraps_article(term.tag.name, {node.tag.name for node in term.walk()})


def _is_container(term: Term) -> bool:
    return term.tag not in (SLOT, GROUP) and term.tag.name not in PROSE_TAGS


def _iter_container_paths(path: list[Term]) -> Iterator[list[Term]]:
    """Yield the path to every non-boilerplate container."""
    if _is_container(path[-1]):
        yield path
    for term in path[-1].body:
        if not _is_boilerplate_element(term):
            yield from _iter_container_paths([*path, term])


def _iter_slots(
    terms: list[Term], parent_tag: str, include_containers: bool
) -> Iterator[tuple[Term, str]]:
    """Yield (slot, parent tag name) for the slots among these terms and their descendants."""
    for term in terms:
        if term.tag is SLOT:
            yield term, parent_tag
        elif not _is_boilerplate_element(term) and (
            include_containers or not _is_container(term)
        ):
            tag_name = parent_tag if term.tag is GROUP else term.tag.name
            yield from _iter_slots(term.body, tag_name, include_containers)


def _prose_score(path: list[Term]) -> float:
    """Score a container by its amount of distinct, non-link text per page.

    A container repeated many times on a page, such as a reader comment, scores lower than a
    single one with the same total text.
    """
    container = path[-1]
    texts = {
        text
        for slot, _ in _iter_slots(container.body, "", False)
        for _, text in slot.texts
    }
    prose_chars = sum(len(text.text) - text.link_chars for text in texts)
    in_article = any(term.tag.name in ("article", "main") for term in path)
    normalizer = math.sqrt(len(container.pages) * len(set(container.pages)))
    return (
        (prose_chars + in_article) * (_ARTICLE_BOOST if in_article else 1) / normalizer
    )


def _find_headline_slots(term: Term) -> list[Term]:
    """Return the h1 slots whose text varies, which excludes a site name repeated on every page."""
    titles = (
        slot for slot, parent_tag in _iter_slots([term], "", True) if parent_tag == "h1"
    )
    return [slot for slot in titles if not slot.is_literal()]


def _find_content_region(path: list[Term]) -> list[Term]:
    """Return the terms that make up a container's content region.

    Use the enclosing article element if there is one. Otherwise use the container, similar
    siblings and standalone prose, starting from the headline.
    """
    container = path[-1]
    for term in reversed(path):
        if term.tag.name == "article":
            return [term]

    def is_content(term: Term) -> bool:
        is_similar = (
            term.key == container.key
            or term.tag.name == container.tag.name == "section"
        )
        return (
            is_similar
            or term.tag.name in PROSE_TAGS
            or not any(map(_is_container, term.walk()))
        )

    siblings = path[-2].body if len(path) > 2 else [container]
    leading_terms = dropwhile(
        lambda term: not _find_headline_slots(term),
        siblings[: siblings.index(container)],
    )
    headline_slots = next(
        filter(None, map(_find_headline_slots, reversed(path[-3:]))), []
    )
    return [
        *leading_terms,
        *filter(is_content, siblings),
        Term(Tag("h1", "h1"), [], headline_slots),
    ]


def _iter_content_slots(path: list[Term]) -> Iterator[tuple[Term, str]]:
    """Yield (slot, parent tag name) for a content region, skipping link lists and record lists."""
    region = _find_content_region(path)
    parent_tags = dict(_iter_slots(region, "", True))
    record_nodes = {
        node
        for term in region
        for container in _iter_repeated_records(term, path)
        for node in container.walk()
    }
    for slot, parent_tag in parent_tags.items():
        excess_link_chars = sum(
            text.link_chars - _MAX_LINK_DENSITY * len(text.text)
            for _, text in slot.texts
        )
        is_link_list = excess_link_chars > 0 and parent_tag != "p"
        if parent_tag == "h1" or not (is_link_list or slot in record_nodes):
            yield slot, parent_tag


def _iter_repeated_records(term: Term, path: list[Term]) -> Iterator[Term]:
    """Yield containers of repeated divs off the main content path, such as comments or teasers."""
    for child in term.body:
        is_off_path = _is_container(term) and all(term.key != node.key for node in path)
        if is_off_path and child.repeated and child.tag.name == "div":
            yield term
        else:
            yield from _iter_repeated_records(child, path)


def _group_blocks_by_page(slots: Iterable[tuple[Term, str]]) -> dict[int, list[_Block]]:
    indexed_blocks = {
        (page, index): (position, parent_tag, text.text)
        for slot, parent_tag in slots
        for page, (index, text), position in zip(slot.pages, slot.texts, slot.positions)
    }
    blocks = defaultdict(list)
    for (page, _), block in sorted(indexed_blocks.items()):
        blocks[page].append(block)
    return blocks
