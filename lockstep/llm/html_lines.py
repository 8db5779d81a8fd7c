"""Parse an HTML page into text lines and an outline of the surrounding markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

from lockstep.llm import page_outline as outline
from lockstep.llm.page_outline import Block, Outline, Region, Role


class Line(NamedTuple):
    """A block of text."""

    text: str
    role: Role


# HTML elements grouped by layout and semantics.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PROSE_TAG_TRAITS = (
    dict.fromkeys(
        "blockquote caption dd dt figcaption li p pre td th".split(), outline.PARAGRAPH
    )
    | dict.fromkeys(_SUBHEADING_TAGS, outline.HEADING)
    | {"h1": outline.HEADING | outline.HEADLINE}
)
_REGION_KINDS = {"main": outline.MAIN, "article": outline.ARTICLE}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Class and id keywords: boilerplate markers, ambiguous words that may also name a topic, and layout terms.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments footer masthead nav "
    "navbar newsletter popup promo replies sidebar sponsored subscribe".split()
)
_TOPIC_WORDS = frozenset(
    "advertising alert banner consent cookie cookies dialog header menu modal navigation notice pagination related "
    "search share sharing social sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container item left links list main page panel posts reader right "
    "section side site slot top user widget wrap wrapper".split()
)
# Names that contain a keyword but do not indicate boilerplate, e.g. "has-sidebar", "tag-cookies" and "post-header".
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:has|no|with|tag|category)[-_][\w-]*|(?:article|entry|post)[-_]+header)"
)
# Screen-reader-only classes, and schema.org types and properties that indicate boilerplate.
_HIDDEN_CLASSES = frozenset(
    "screen-reader-text skip-link sr-only visually-hidden".split()
)
_BOILERPLATE_ITEM_TYPES = frozenset(
    "comment sitenavigationelement usercomments wpadblock wpfooter wpheader wpsidebar".split()
)

# Comment section headings in English, German, French and Spanish. The word on its own could also be a topic.
_COMMENTS = "(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
_COMMENT_HEADING = re.compile(
    rf"(?P<bare>{_COMMENTS}):?|(?:[0-9]+|no|one|readers?'?) {_COMMENTS}:?|{_COMMENTS} ?\([0-9]+\)"
    r"|(?:[0-9]+|one) (?:comments?|replies|responses?|thoughts?) (?:on|to) [\"“].*|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_COPYRIGHT_NOTICE = re.compile(
    r"(?:©|copyright (?:©|\(c\)|[0-9]{4}\b)).{0,150}", re.IGNORECASE
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    |(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python refuses to parse very long decimal integers, and none of them is a valid code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    `kind` is the highest kind of any enclosing region. `is_furniture` flags definite boilerplate, based on tag or role.
    `discussion` is the tag of the heading that started a comment section, and is set on everything in that section.
    """

    tag: str = ""
    region: int = 0
    kind: int = outline.PLAIN
    traits: int = 0
    is_furniture: bool = False
    is_hidden: bool = False
    discussion: str = ""


def parse_page(page: str) -> tuple[list[str], Outline]:
    """Return candidate content blocks in page order, and their outline. Decodes entities and collapses whitespace.

    Excludes scripts, styles, HTML comments, hidden elements, boilerplate identified by tag or role (navigation,
    banners, etc.), and link-only blocks and copyright notices outside articles. Tolerates unclosed and unmatched tags.
    """
    texts = []
    page_outline = Outline([Region(0, outline.PLAIN, outline.UNMARKED)], [])
    for text, element in _blocks(page, page_outline.regions):
        is_link_or_copyright = (
            element.traits & outline.LINK or _COPYRIGHT_NOTICE.fullmatch(text)
        )
        if not (
            element.is_furniture
            or (is_link_or_copyright and element.kind != outline.ARTICLE)
        ):
            texts.append(text)
            page_outline.blocks.append(Block(element.region, element.traits, len(text)))
    return texts, page_outline


def extract_page_lines(page: str) -> list[Line]:
    """Return the blocks from `parse_page`, with roles inferred from markup alone."""
    texts, page_outline = parse_page(page)
    return list(map(Line, texts, page_outline.roles()))


def _blocks(page: str, regions: list[Region]) -> list[tuple[str, _Element]]:
    """Return each block's text and innermost element, appending any new regions to `regions`.

    The element is a link only if all of the block's text is linked.
    """
    blocks, fragments, stack, open_tags, position, heading_index = (
        [],
        [],
        [_Element()],
        Counter(),
        0,
        0,
    )

    def flush_block() -> None:
        if elements := [
            element for fragment, element in fragments if not fragment.isspace()
        ]:
            text = " ".join("".join(fragment for fragment, _ in fragments).split())
            blocks.append(
                (text, min(elements, key=lambda element: element.traits & outline.LINK))
            )
        fragments.clear()

    def add_text(text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#0\1", text))
        if text:
            fragments.append((text, stack[-1]))

    def close_element(tag: str) -> None:
        while True:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if (
                element.tag not in _INLINE_TAGS
                or element.is_furniture != stack[-1].is_furniture
            ):
                flush_block()
            if element.tag == tag:
                return

    def close_heading(tag: str) -> None:
        close_element(tag)
        if len(blocks) == heading_index + 1 and not blocks[-1][1].traits & outline.LINK:
            (text, heading), container = blocks[-1], stack[-1]
            stack[-1] = _apply_heading(tag, text, container, stack[-2:-1], regions)
            if heading.region == container.region:
                blocks[-1] = text, heading._replace(region=stack[-1].region)

    for markup in _MARKUP.finditer(page):
        add_text(page[position : markup.start()])
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag and tag not in _INLINE_TAGS:
            flush_block()
        if markup["end"]:
            if open_tags[tag]:
                (close_heading if tag in _SUBHEADING_TAGS else close_element)(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and markup["attributes"].endswith("/"))
        ):
            if (
                open_tags["p"]
                and tag not in _INLINE_TAGS
                and tag not in ("button", "svg")
            ):
                close_element("p")
            while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element(stack[-1].tag)
            if tag in _SUBHEADING_TAGS:
                heading_index = len(blocks)
            element = _open_element(tag, markup["attributes"], stack[-1], regions)
            if element.is_furniture != stack[-1].is_furniture:
                flush_block()
            stack.append(element)
            open_tags[tag] += 1
    add_text(page[position:])
    flush_block()
    return blocks


def _apply_heading(
    tag: str,
    text: str,
    container: _Element,
    parents: list[_Element],
    regions: list[Region],
) -> _Element:
    """Return a heading's container, updated for the content that follows. `parents` holds its parent, if any.

    A comment section heading starts a new region for the rest of the container. If a regular heading of the same
    or higher rank follows, that region is reclassified as an ordinary section of the article.
    """
    comment_match = _COMMENT_HEADING.fullmatch(text)
    owns_comment_section = container.discussion and not any(
        parent.discussion for parent in parents
    )
    if owns_comment_section and tag <= container.discussion:
        if not comment_match:
            regions[container.region] = regions[container.region]._replace(
                mark=outline.UNMARKED
            )
        container = container._replace(
            region=regions[container.region].parent, discussion=""
        )
    if not comment_match or container.discussion or container.is_furniture:
        return container
    regions.append(
        Region(
            container.region,
            outline.PLAIN,
            outline.HINTED if comment_match["bare"] else outline.LIKELY,
        )
    )
    return container._replace(region=len(regions) - 1, discussion=tag)


def _open_element(
    tag: str, raw_attrs: str, parent: _Element, regions: list[Region]
) -> _Element:
    attrs = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )
    if tag in ("html", "body", "main"):
        attrs = {}
    kind = _REGION_KINDS.get(tag) or _REGION_KINDS.get(attrs.get("role"), outline.PLAIN)
    is_hidden = parent.is_hidden or tag == "template" or "hidden" in attrs
    is_hidden = is_hidden or "display:none" in attrs.get("style", "").replace(" ", "")
    is_hidden = is_hidden or not _HIDDEN_CLASSES.isdisjoint(
        attrs.get("class", "").split()
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS and (tag, parent.tag) != (
        "footer",
        "blockquote",
    )
    is_boilerplate = (
        is_boilerplate
        or (tag == "header" and not parent.kind)
        or attrs.get("role") in _BOILERPLATE_ROLES
    )
    # A main element nested in boilerplate means the boilerplate element was never closed.
    is_boilerplate = (
        is_hidden or is_boilerplate or (parent.is_furniture and kind != outline.MAIN)
    )

    if tag in _INLINE_TAGS:
        # Classes and ids on inline elements mostly style body text, e.g. "comment" in a code listing.
        traits = parent.traits | outline.LINK * (tag == "a")
        return _Element(
            tag,
            parent.region,
            parent.kind,
            traits,
            is_boilerplate,
            is_hidden,
            parent.discussion,
        )
    region = parent.region
    mark = (
        outline.MARKED
        if _declares_boilerplate(tag, attrs)
        else _score_boilerplate_names(tag, attrs)
    )
    if kind == outline.ARTICLE and parent.discussion:
        kind, mark = outline.PLAIN, outline.MARKED
    if (kind or mark) and not is_boilerplate:
        region = len(regions)
        regions.append(Region(parent.region, kind, mark))
    traits = _PROSE_TAG_TRAITS.get(
        tag, parent.traits & (outline.PARAGRAPH | outline.HEADING)
    )
    return _Element(
        tag,
        region,
        max(kind, parent.kind),
        traits,
        is_boilerplate,
        is_hidden,
        parent.discussion,
    )


def _declares_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether the markup declares an element as non-content. Not conclusive, since it may wrap a whole page."""
    microdata = attrs.get("itemprop"), attrs.get("itemtype", "").rpartition("/")[2]
    return (
        tag == "form"
        or attrs.get("aria-hidden") == "true"
        or not _BOILERPLATE_ITEM_TYPES.isdisjoint(microdata)
    )


def _score_boilerplate_names(tag: str, attrs: dict[str, str]) -> int:
    """Score how strongly an element's classes and id indicate boilerplate.

    An id is a weaker signal because it is often a section title.
    """
    score = outline.UNMARKED
    for attribute in ("class",) if tag in _PROSE_TAG_TRAITS else ("class", "id"):
        for name in (
            _DESCRIPTIVE_CLASS_PATTERN.sub("", attrs[attribute]).split()
            if attribute in attrs
            else ()
        ):
            words = set(re.findall("[a-z]+", name))
            if words & _BOILERPLATE_WORDS or words & _TOPIC_WORDS:
                signals = bool(words & _BOILERPLATE_WORDS), attribute == "class"
                if words - _BOILERPLATE_WORDS - _TOPIC_WORDS - _LAYOUT_WORDS:
                    score = max(
                        score, outline.LIKELY if all(signals) else outline.HINTED
                    )
                else:
                    score = max(
                        score, outline.MARKED if any(signals) else outline.HINTED
                    )
    return score
