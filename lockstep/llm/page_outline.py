"""Locate a page's main content using its markup and the lines it shares with other pages.

Markup is only a signal. A region is an element with semantic meaning: an article, the main element, a form,
or an element with a name like "sidebar". The main region is the one that directly contains the most text,
weighted by markup, with lines that also appear on neighbouring pages down-weighted. Ancestors of the main
region are never treated as boilerplate (``Role.FURNITURE``), regardless of their names.
"""

from array import array
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from itertools import batched, chain
from typing import NamedTuple

# The element type of a region.
PLAIN, MAIN, ARTICLE = range(3)
# How strongly a region's tag or name indicates boilerplate. A HINTED name may just be a topic, like "binary-search".
# A LIKELY name also contains other terms, like "content-sidebar-wrap".
UNMARKED, HINTED, LIKELY, MARKED = range(4)
# Bit flags for the traits of a line.
PARAGRAPH, HEADING, HEADLINE, LINK = 1, 2, 4, 8

# The per-character weight for each region kind, and the multipliers applied to it.
_KIND_WEIGHTS = (1, 2, 3)
_WITH_HEADLINE = 4
_OUTSIDE_PROSE = 0.5
_SHARED = 0.1
_IN_FURNITURE = 0.1
# Another article with less than this fraction of the main region's text is a teaser.
_TEASER_SHARE = 0.5
# A single paragraph of this length may be main content even if its markup indicates boilerplate.
_STORY_CHARACTERS = 200


class Role(IntEnum):
    """Classification of a line as boilerplate, undecided or main content, based on its position in the page."""

    FURNITURE = 0
    UNDECIDED = 1
    ARTICLE = 2


class Region(NamedTuple):
    """An element with semantic meaning. Region 0 is the page root, and parents precede their children."""

    parent: int
    kind: int
    mark: int


class Block(NamedTuple):
    """Metadata for one line: its innermost enclosing region, trait flags and length."""

    region: int
    traits: int
    length: int


@dataclass(slots=True)
class _RegionContent:
    """Content statistics for a region, excluding its nested regions."""

    text: float = 0
    lines: int = 0
    paragraphs: int = 0
    has_headline: bool = False
    has_linked_title: bool = False


class Outline(NamedTuple):
    """The page structure needed to select the main content, compact enough to shuffle."""

    regions: list[Region]
    blocks: list[Block]

    def to_bytes(self) -> bytes:
        """Serialise the outline as packed unsigned integers."""
        return array(
            "I", chain([len(self.regions)], *self.regions, *self.blocks)
        ).tobytes()

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Outline":
        """Deserialise an outline produced by `to_bytes`."""
        num_regions, *values = array("I", packed)
        triples = list(batched(values, 3))
        return cls(
            list(map(Region._make, triples[:num_regions])),
            list(map(Block._make, triples[num_regions:])),
        )

    def roles(self, shared_lines: Collection[int] = ()) -> list[Role]:
        """Return each line's role. `shared_lines` holds the indices of lines found on other pages of the site.

        ARTICLE is the prose of the main article. FURNITURE covers lines outside the article or main element
        containing the main region, in a teaser, or in marked boilerplate that does not contain the main region.
        If regions tie on score, the first is the main region.
        """
        marks = self._settled_marks()
        contents = self._contents(marks, shared_lines)
        region_roles = self._region_roles(
            marks, contents, self._main_region(marks, contents)
        )
        return [
            (
                region_roles[region]
                if _is_prose(traits)
                else min(region_roles[region], Role.UNDECIDED)
            )
            for region, traits, _ in self.blocks
        ]

    def _settled_marks(self) -> list[int]:
        """Resolve each boilerplate mark to HINTED if the region's content contradicts it, otherwise to MARKED."""
        direct_sizes = [0] * len(self.regions)
        region_traits = [0] * len(self.regions)
        for region, traits, length in self.blocks:
            if not traits & LINK:
                direct_sizes[region], region_traits[region] = (
                    direct_sizes[region] + length,
                    region_traits[region] | traits,
                )
        sizes = direct_sizes.copy()
        for index, (parent, _, mark) in reversed([*enumerate(self.regions)]):
            if mark in (HINTED, LIKELY):
                sizes[parent], region_traits[parent] = (
                    sizes[parent] + sizes[index],
                    region_traits[parent] | region_traits[index],
                )

        kinds = [PLAIN]
        marks = [UNMARKED]
        highest_kind = max(region.kind for region in self.regions)
        for (parent, kind, mark), traits, size in zip(
            self.regions[1:], region_traits[1:], sizes[1:], strict=True
        ):
            kinds.append(max(kind, kinds[parent]))
            is_title = kinds[parent] and traits & HEADLINE
            has_prose = traits & PARAGRAPH or size >= _STORY_CHARACTERS
            is_section = kind or (has_prose and (kinds[parent] or traits & HEADING))
            is_only_content = (
                kinds[parent] == highest_kind
                and direct_sizes[parent] < _STORY_CHARACTERS <= size
            )
            is_contradicted = (
                is_title
                or (mark == HINTED and is_section)
                or (mark != MARKED and is_only_content)
            )
            marks.append(
                min(mark, HINTED) if is_contradicted else MARKED if mark else UNMARKED
            )
        return marks

    def _contents(
        self, marks: list[int], shared_lines: Collection[int]
    ) -> list[_RegionContent]:
        """Compute content statistics per region. PLAIN regions that are only HINTED roll up into their parent."""
        owners = []
        contents = [_RegionContent() for _ in self.regions]
        for index, (parent, kind, _) in enumerate(self.regions):
            owners.append(
                owners[parent] if marks[index] == HINTED and kind == PLAIN else index
            )
        for index, (region, traits, length) in enumerate(self.blocks):
            content = contents[owners[region]]
            is_shared = index in shared_lines
            content.has_linked_title |= traits == HEADING | LINK and not content.lines
            if not traits & LINK:
                content.text += (
                    length
                    * (1 if _is_prose(traits) else _OUTSIDE_PROSE)
                    * (_SHARED if is_shared else 1)
                )
                content.lines += 1
                content.paragraphs += traits & PARAGRAPH
                content.has_headline |= bool(traits & HEADLINE) and not is_shared
        return contents

    def _main_region(self, marks: list[int], contents: list[_RegionContent]) -> int:
        has_containers = any(region.kind for region in self.regions)
        in_boilerplate = []
        scores = []
        for (parent, kind, _), mark, content in zip(
            self.regions, marks, contents, strict=True
        ):
            in_boilerplate.append(
                bool(in_boilerplate)
                and kind != MAIN
                and (mark == MARKED or in_boilerplate[parent])
            )
            # An article whose title links to another page may be a teaser.
            score = (
                content.text
                * _KIND_WEIGHTS[PLAIN if content.has_linked_title else kind]
            )
            if content.has_headline and content.lines > 1:
                score *= _WITH_HEADLINE
            elif in_boilerplate[-1]:
                has_body_text = (
                    content.paragraphs > 1
                    or content.paragraphs * content.text >= _STORY_CHARACTERS
                )
                score *= (
                    _IN_FURNITURE
                    if kind or (has_body_text and not has_containers)
                    else 0
                )
            scores.append(score)
        return scores.index(max(scores))

    def _region_roles(
        self, marks: list[int], contents: list[_RegionContent], main_index: int
    ) -> list[Role]:
        main_path = [main_index]
        while main_path[-1]:
            main_path.append(self.regions[main_path[-1]].parent)
        containers = [index for index in main_path if self.regions[index].kind]
        scope = max(
            reversed(containers), key=lambda index: self.regions[index].kind, default=0
        )
        main_content, main_path = contents[main_index], set(main_path)
        # Articles without a headline are peers, like the posts of a thread.
        has_teasers = main_content.has_headline or self.regions[scope].kind != ARTICLE

        roles = [Role.FURNITURE if scope else Role.UNDECIDED]
        is_dropped = [False]
        for index, (parent, kind, _) in enumerate(self.regions[1:], 1):
            is_off_main_path = index not in main_path
            is_teaser = (
                has_teasers and kind == ARTICLE and roles[parent] != Role.ARTICLE
            )
            is_teaser = (
                is_teaser and contents[index].text < _TEASER_SHARE * main_content.text
            )
            is_dropped.append(
                is_off_main_path
                and (is_dropped[parent] or marks[index] == MARKED or is_teaser)
            )
            role = (
                Role.ARTICLE
                if kind == ARTICLE
                else Role.UNDECIDED if index == scope else roles[parent]
            )
            if is_off_main_path and marks[index] == HINTED:
                role = min(role, Role.UNDECIDED)
            roles.append(Role.FURNITURE if is_dropped[-1] else role)
        return roles


def _is_prose(traits: int) -> bool:
    return 0 < traits < LINK
