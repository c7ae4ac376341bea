"""Tokenize HTML into a balanced stream of block-level start tags, end tags and text."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Wrapper alignment is recursive, so deeply nested pages keep their outermost and innermost levels.
OUTER_LEVELS, INNER_LEVELS = 100, 30

# Tags that contain or structure prose, as opposed to page layout tags.
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption address "
    "table caption thead tbody tfoot tr th".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr acronym ruby rp rt".split()
)
_BREAK_TAGS = set(
    "html head body br hr area base col embed input link meta source track".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "nav aside footer form menu dialog button label select svg audio video canvas object".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo "
    "sidebar aside complementary widget related share social newsletter subscribe login signup "
    "notice cookie cookies consent gdpr disclaimer copyright alert popup modal dialog "
    "comment comments replies responses".split()
)
_ARTICLE_TAGS = {"main", "article", "h1", "p"}
_STATE_WORDS = {"has", "with", "without", "no"}
# Class prefixes that indicate a post's topic, and tags whose id is derived from the heading text.
_TOPIC_PREFIXES = ("category-", "tag-", "topic-")
_ANCHOR_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
          (?: (?:[^<>]*[\s"'])?/> | .*?(?:</\1\s*>|\Z) )
        | [!?][^>]*>?
        | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Tag(NamedTuple):
    """A start tag. ``label`` is the tag name plus its class (or else id) words, without digits."""

    name: str
    label: str
    is_furniture: bool = False


class Text(NamedTuple):
    """A text block with HTML entities decoded and whitespace collapsed."""

    text: str
    link_chars: int


def tokenize(html: str) -> Iterator[Tag | Text | None]:
    """Tokenize a page, inferring missing end tags. A None token closes the innermost open tag.

    Inline tags are unwrapped, and comments, scripts and styles are skipped. Tags are matched at any
    depth. An element with at least ``OUTER_LEVELS`` ancestors and ``INNER_LEVELS`` levels of
    descendants is unwrapped, unless it is the outermost such element to mark boilerplate or
    article content.
    """
    tokens = list(_iter_balanced_tokens(html))
    mid_depth_elements = (
        _iter_mid_depth_elements(tokens)
        if len(tokens) > OUTER_LEVELS + INNER_LEVELS
        else []
    )
    dropped_indices, marker_ends = set(), {}
    for start, end, marker in sorted(mid_depth_elements):
        if marker and start > max(
            marker_ends.get(marker, 0), marker_ends.get("furniture", 0)
        ):
            marker_ends[marker] = end
        else:
            dropped_indices |= {start, end}
    return (token for index, token in enumerate(tokens) if index not in dropped_indices)


def wraps_article(name: str, inner_tags: set[str]) -> bool:
    """Return whether an element containing ``inner_tags`` wraps the main article."""
    has_headline = "h1" in inner_tags and not inner_tags.isdisjoint({"article", "p"})
    return "main" in inner_tags or (
        has_headline and name in ("div", "section", "article", "form")
    )


def _iter_mid_depth_elements(
    tokens: list[Tag | Text | None],
) -> Iterator[tuple[int, int, str]]:
    """Yield the start, end and marker (if any) of elements between the outer and inner levels."""
    starts, heights, last_index_by_tag = [], [0], {}
    for index, token in enumerate(tokens):
        if isinstance(token, Tag):
            starts.append(index)
            heights.append(0)
            last_index_by_tag[token.name] = index
        elif token is None:
            start, height = starts.pop(), heights.pop()
            heights[-1] = max(heights[-1], height + 1)
            if len(starts) >= OUTER_LEVELS and height >= INNER_LEVELS:
                tag = tokens[start]
                inner_tags = {
                    name
                    for name in _ARTICLE_TAGS
                    if last_index_by_tag.get(name, -1) >= start
                }
                if tag.is_furniture and not wraps_article(tag.name, inner_tags):
                    yield start, index, "furniture"
                else:
                    yield start, index, tag.name if tag.name in _ARTICLE_TAGS else ""


def _iter_balanced_tokens(html: str) -> Iterator[Tag | Text | None]:
    open_tags: list[str] = []
    open_counts: Counter[str] = Counter()
    fragments: list[str] = []
    position = link_chars = 0
    in_link = False
    for match in _MARKUP.finditer(html + "<br>"):
        if match.start() > position:
            fragments.append(_decode_entities(html[position : match.start()]))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        position = match.end()
        _, is_end_tag, name, attributes = match.groups("")
        name = "br" if position > len(html) else name.lower()
        in_link = (
            not is_end_tag
            if name == "a"
            else in_link and (not is_end_tag or name in _INLINE_TAGS)
        )
        tag = _parse_tag(name, attributes) if not is_end_tag else None
        can_unwrap = name in _INLINE_TAGS and open_tags[-1:] != [name]
        if not name or (
            can_unwrap and (is_end_tag or name == "img" or not tag.is_furniture)
        ):
            continue

        if block := " ".join("".join(fragments).split()):
            yield Text(block, min(link_chars, len(block)))
        fragments, link_chars = [], 0
        if is_end_tag:
            while open_counts[name]:
                yield None
                open_counts[open_tags[-1]] -= 1
                if open_tags.pop() == name:
                    break
        elif name not in _BREAK_TAGS and not _SELF_CLOSING.search(attributes):
            tags_to_close = (
                () if name in _INLINE_TAGS else _IMPLIED_END_TAGS.get(name, {"p"})
            )
            while open_tags and open_tags[-1] in tags_to_close:
                open_counts[open_tags.pop()] -= 1
                yield None
            yield _apply_article_context(tag, open_counts["article"] > 0)
            open_tags.append(name)
            open_counts[name] += 1
    yield from [None] * len(open_tags)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects very long integer strings, and eight digits already exceed every code point.
    """
    if "&#" in text:
        text = _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    return unescape(text)


def _parse_tag(name: str, attributes: str) -> Tag:
    if not attributes:
        return Tag(name, name, name in _BOILERPLATE_TAGS)
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids, roles = (
        _split_class_names(values.get(key, "")) for key in ("class", "id", "role")
    )
    if name in _ANCHOR_TAGS and not _BOILERPLATE_WORDS.issuperset(ids):
        ids = []
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(classes + ids + roles)
        or (classes or ids) in (["header"], ["site", "header"])
        or "hidden" in values
        or bool(_HIDING_STYLE.search(values.get("style", "")))
    )
    return Tag(name, ".".join([name, *(classes or ids)]), is_boilerplate)


def _split_class_names(names: str) -> list[str]:
    """Split class names into words.

    State and topic classes such as ``has-sidebar`` and ``tag-social`` are skipped because they do
    not describe the element itself.
    """
    non_topic_names = (
        name for name in names.split() if not name.startswith(_TOPIC_PREFIXES)
    )
    word_lists = (re.findall("[A-Z]?[a-z]+|[A-Z]+", name) for name in non_topic_names)
    return [
        word.lower()
        for words in word_lists
        if _STATE_WORDS.isdisjoint(words)
        for word in words
    ]


def _apply_article_context(tag: Tag, in_article: bool) -> Tag:
    """Mark site headers (outside any article) and nested articles (comments) as boilerplate."""
    if tag.name in ("header", "article") and (tag.name == "article") == in_article:
        return tag._replace(is_furniture=True)
    return tag
