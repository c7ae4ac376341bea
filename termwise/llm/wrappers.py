"""Wrapper induction with union-free regular expressions over HTML tokens (Crescenzi et al., 2001).

The wrapper is initialized from the first page and generalized by aligning each subsequent page
with it. Mismatched text becomes a slot, consecutive repeats become a repeated group, and tags
present on only one side become optional. Alternation is not supported. Aligning a page also binds
its text tokens to the slots.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import groupby

from termwise.llm.markup import PROSE_TAGS, Tag, Text, tokenize

SLOT = Tag("#text", "#text")
GROUP = Tag("#group", "#group")
PAGE = Tag("#page", "#page")

_MAX_PERIOD = 4


class Position:
    """The location of a text node or element in its source page, independent of alignment."""

    __slots__ = ("parent", "step")

    def __init__(self, parent: "Position | None", step: str):
        self.parent, self.step = parent, step

    def path(self) -> str:
        """Return the path from the page root, which identifies a slot across a host's wrappers."""
        return f"{self.parent.path()}/{self.step}" if self.parent else self.step


class Term:
    """A wrapper node: a text slot, an element or a group. Any term may be optional or repeated.

    ``pages`` holds one page index per match. For a slot, ``texts`` holds the token index and text
    of each match, and ``positions`` holds its location in the tag tree.
    """

    __slots__ = (
        "tag",
        "key",
        "body",
        "optional",
        "repeated",
        "pages",
        "texts",
        "positions",
    )

    def __init__(self, tag: Tag, pages: list[int], body: list["Term"] | None = None):
        self.tag = tag
        self.key = tag.label
        self.pages = pages
        self.body = body or []
        self.optional = self.repeated = False
        self.texts: list[tuple[int, Text]] = []
        self.positions: list[Position] = []

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for term in self.body:
            yield from term.walk()

    def is_literal(self) -> bool:
        """Return whether this slot matched more than once, always with the same text."""
        return len({text.text for _, text in self.texts}) == 1 < len(self.pages)

    def __str__(self) -> str:
        inner = "".join(map(str, self.body))
        if self.tag is SLOT:
            inner = repr(self.texts[0][1].text) if self.is_literal() else "#text"
        elif self.tag not in (GROUP, PAGE):
            inner = f"<{self.tag.label}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def infer_wrapper(pages: Iterable[str]) -> Term:
    """Infer a wrapper that matches all pages. Pages are indexed from 0 in input order."""
    wrapper = None
    for page_index, html in enumerate(pages):
        page = _parse_page(html, page_index)
        wrapper = page if wrapper is None else _generalize(wrapper, page)
    return wrapper or Term(PAGE, [])


def _parse_page(html: str, page_index: int) -> Term:
    stack: list[Term] = []

    def create_term(tag: Tag) -> Term:
        term = Term(tag, [page_index])
        term.positions.append(
            Position(stack[-1].positions[0] if stack else None, tag.label)
        )
        return term

    stack.append(create_term(PAGE))
    for token_index, token in enumerate(tokenize(html)):
        if token is None:
            element = stack.pop()
            first_child_step = element.body[0].positions[0].step if element.body else ""
            _disambiguate_siblings(element.body)
            element.body = _collapse_repeats(element.body)
            if (
                element.key == element.tag.name in ("div", "td", "tr", "table")
                and element.body
            ):
                # Identify an unqualified layout tag by its first child.
                element.key += f">{element.body[0].key}"
                element.positions[0].step += f">{first_child_step}"
            element.key += "!" * element.tag.is_furniture
            stack[-1].body.append(element)
        elif isinstance(token, Text):
            stack[-1].body.append(slot := create_term(SLOT))
            slot.texts.append((token_index, token))
        else:
            stack.append(create_term(token))
    _disambiguate_siblings(stack[0].body)
    stack[0].body = _collapse_repeats(stack[0].body)
    return stack[0]


def _disambiguate_siblings(siblings: list[Term]) -> None:
    """Add sibling context to the path steps of prose tags and tags that occur in multiple runs."""
    if len(siblings) < 2:
        return
    positions = (term.positions[0] for term in siblings)
    runs = [list(run) for _, run in groupby(positions, lambda position: position.step)]
    steps = [run[0].step for run in runs]
    seen, remaining = set(), Counter(steps)
    for run, prev_step, step, next_step in zip(
        runs, ["", *steps], steps, [*steps[1:], ""]
    ):
        remaining[step] -= 1
        name = f"{step} after {prev_step}" if step in seen else step
        if next_step and (remaining[step] or step in PROSE_TAGS):
            name += f" before {next_step}"
        seen.add(step)
        for position in run:
            position.step = name


def _generalize(term: Term, other: Term) -> Term:
    """Generalize ``term`` in place to also cover ``other``, which must have the same key."""
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.pages += other.pages
    term.texts += other.texts
    term.positions += other.positions
    if term.body or other.body:
        term.body = _align(term.body, other.body)
    return term


def _keys(terms: list[Term]) -> list:
    return [term.key for term in terms]


def _align(existing: list[Term], new: list[Term]) -> list[Term]:
    if _keys(existing) == _keys(new):
        return list(map(_generalize, existing, new))
    existing, new = _match_groups(existing, new), _match_groups(new, existing)
    aligned = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, _keys(existing), _keys(new)
    ).get_opcodes():
        if opcode == "equal":
            aligned += map(_generalize, existing[i1:i2], new[j1:j2])
        else:
            for term in existing[i1:i2] + new[j1:j2]:
                term.optional = True
                aligned.append(term)
    return aligned


def _make_group(terms: list[Term]) -> Term:
    group = Term(GROUP, list(terms[0].pages), terms)
    group.key = tuple(_keys(terms))
    return group


def _merge_neighbours(terms: list[Term]) -> list[Term]:
    merged: list[Term] = []
    for term in terms:
        if merged and merged[-1].key == term.key:
            _generalize(merged[-1], term).repeated = True
        else:
            merged.append(term)
    return merged


def _group_matching_runs(terms: list[Term], key: tuple) -> list[Term]:
    """Group each run of terms whose key sequence equals ``key``."""
    keys, grouped, start = tuple(_keys(terms)), [], 0
    while start < len(terms):
        matches = keys[start : start + len(key)] == key
        grouped.append(
            _make_group(terms[start : start + len(key)]) if matches else terms[start]
        )
        start += len(key) if matches else 1
    return _merge_neighbours(grouped)


def _match_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group runs that match a group in ``other_terms``, even if they occur only once."""
    for key in dict.fromkeys(other.key for other in other_terms if other.tag is GROUP):
        terms = _group_matching_runs(terms, key)
    return terms


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each short, consecutively repeated sequence into a single repeated term."""
    terms = _merge_neighbours(terms)
    for period in range(2, min(_MAX_PERIOD, len(terms) // 2) + 1):
        keys = tuple(_keys(terms))
        ngrams = [keys[start : start + period] for start in range(len(keys))]
        repeats = (
            ngram
            for ngram, following in zip(ngrams, ngrams[period:])
            if ngram == following
        )
        for key in dict.fromkeys(repeats):
            terms = _group_matching_runs(terms, key)
    return terms
