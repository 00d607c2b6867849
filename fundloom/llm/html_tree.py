"""Parse HTML pages into trees of text-bearing blocks and extract features for each node."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from fundloom.llm.html_names import (
    CONTENT_ROLES,
    BOILERPLATE_ROLES,
    ROLES,
    TAG_ROLES,
    TOKEN_BITS,
    AttributeHints,
    parse_attributes,
)

_BLOCK_TAGS = {
    *TAG_ROLES,
    *"div section center details summary hgroup legend hr ul ol dl".split(),
}
_BLOCK_TAGS |= {"table", "thead", "tbody", "tfoot", "tr"}
_VOID_TAGS = set("area base col embed img input link meta source track wbr".split())
_NEVER_OPENED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_NON_TEXT_TAGS = set(
    "template svg canvas object video audio select datalist button".split()
)
_CONTROL_TAGS = {"input", "label", "select", "button"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Maps a start tag to the open blocks it implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Matches a comment, declaration, raw-text element or tag. Captures the raw-text element's name,
# then a tag's slash, name and attributes. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)|[!?][^>]*+>?
    |(script|style|title|textarea|noscript|iframe|noframes)(?![^\s/>]).*?(?:</\1\b[^>]*+>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)

# Used to truncate numeric character references to 8 significant digits. Extra digits don't change
# the decoded result, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_NODE_FIELDS = """roles above below tagged doubtful tokens cue depth start
    chars link_chars stops tags controls blocks""".split()


@dataclass(frozen=True)
class PageTrees:
    """Block trees for a batch of pages, stored as flat node arrays in post-order.

    Each leaf is one text block. Its ancestors are the enclosing block elements, up to the page
    root, whose parent index is -1. Elements with no visible text and plain single-child wrappers
    are omitted.
    """

    pages: np.ndarray
    parents: np.ndarray
    texts: list[str | None]
    facts: dict[str, np.ndarray]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> PageTrees:
        """Parse full pages in linear time, tolerating malformed or deeply nested HTML."""
        builder = _TreeBuilder()
        node_counts = np.array([builder.add_page(page) for page in pages], int)
        node_attrs = (
            np.array(builder.facts, np.int64).reshape(-1, len(_NODE_FIELDS)).T.copy()
        )
        page_ids = np.repeat(np.arange(len(node_counts)), node_counts)
        return cls(
            page_ids,
            np.array(builder.parents, int),
            builder.texts,
            dict(zip(_NODE_FIELDS, node_attrs)),
        )

    def features(self) -> dict[str, np.ndarray]:
        """Return the model's input features by name, with one value per node."""
        extractors = (
            self._hints,
            self._tokens,
            self._densities,
            self._neighbours,
            self._siblings,
        )
        return {
            name: values for extract in extractors for name, values in extract().items()
        }

    def _hints(self) -> dict[str, np.ndarray]:
        """Compute role features for each node, its ancestors, its subtree and its page."""
        attrs = self.facts
        page_roles = attrs["below"][self._roots()]
        other_roles = page_roles & ~(attrs["above"] | attrs["below"])
        scopes = {"is": attrs["roles"], "in": attrs["above"]}
        features = {
            f"{s}_{name}": scopes[s] & bit > 0
            for s in scopes
            for name, bit in ROLES.items()
        }
        for name in ("story", "main", "title"):
            features[f"holds_{name}"] = attrs["below"] & ROLES[name] > 0
            features[f"page_has_{name}"] = page_roles & ROLES[name] > 0
            features[f"beside_{name}"] = other_roles & ROLES[name] > 0
        role_masks = {"furniture": BOILERPLATE_ROLES, "content": CONTENT_ROLES}
        attr_by_prefix = {
            "is": "roles",
            "in": "above",
            "tagged": "tagged",
            "maybe": "doubtful",
        }
        for prefix, attr in attr_by_prefix.items():
            features |= {
                f"{prefix}_{kind}": attrs[attr] & mask > 0
                for kind, mask in role_masks.items()
            }
        return features | {"nearest_cue": attrs["cue"]}

    def _tokens(self) -> dict[str, np.ndarray]:
        """Return the nearest named element's hashed tokens, for learning site-specific names."""
        return {
            f"token_{bit}": self.facts["tokens"] >> bit & 1 for bit in range(TOKEN_BITS)
        }

    def _densities(self) -> dict[str, np.ndarray]:
        attrs, roots = self.facts, self._roots()
        chars = attrs["chars"]
        non_link_chars = attrs["chars"] - attrs["link_chars"]
        return {
            "depth": attrs["depth"],
            "blocks": attrs["blocks"],
            "block_length": chars / attrs["blocks"],
            "text_density": chars / (1 + attrs["tags"]),
            "link_density": attrs["link_chars"] / chars,
            "control_density": attrs["controls"] / attrs["blocks"],
            "stop_density": attrs["stops"] / chars,
            "page_share": non_link_chars / (1 + non_link_chars[roots]),
            "share_before": attrs["start"] / chars[roots],
            "share_after": 1 - (attrs["start"] + chars) / chars[roots],
        }

    def _neighbours(self) -> dict[str, np.ndarray]:
        """Compute each node's sibling position and features of its previous and next siblings."""
        attrs = self.facts
        group_ids = np.where(self.parents < 0, -1 - self.pages, self.parents)
        order = np.argsort(group_ids, kind="stable")
        rank = np.argsort(order)
        start, end = (
            np.searchsorted(group_ids[order], group_ids, side)
            for side in ("left", "right")
        )
        node_features = {
            "link_density": attrs["link_chars"] / attrs["chars"],
            "block_length": attrs["chars"] / attrs["blocks"],
            "holds_title": attrs["below"] & ROLES["title"] > 0,
            "is_furniture": attrs["roles"] & BOILERPLATE_ROLES > 0,
            **{
                f"is_{n}": attrs["roles"] & ROLES[n] > 0
                for n in ("paragraph", "section")
            },
        }
        features = {"siblings_before": rank - start, "siblings_after": end - 1 - rank}
        for side, sibling_rank in (("previous", rank - 1), ("next", rank + 1)):
            exists, sibling = (sibling_rank >= start) & (
                sibling_rank < end
            ), order.take(sibling_rank, mode="clip")
            features |= {
                f"{side}_{n}": np.where(exists, v[sibling], -1)
                for n, v in node_features.items()
            }
        return features

    def _siblings(self) -> dict[str, np.ndarray]:
        """Aggregate over each node's sibling group and compare the node with those aggregates."""
        attrs = self.facts
        nodes = np.arange(len(self.parents))
        roots = self._roots()
        parent = np.where(self.parents < 0, nodes, self.parents)

        def sum_children(values: np.ndarray) -> np.ndarray:
            return np.bincount(parent, values * (self.parents >= 0), len(nodes))

        def average_siblings(
            values: np.ndarray, weights: np.ndarray | int = 1
        ) -> np.ndarray:
            return (
                sum_children(values * weights) / np.maximum(sum_children(weights), 1)
            )[parent]

        non_link_chars = attrs["chars"] - attrs["link_chars"]
        title_counts = sum_children(attrs["roles"] & ROLES["title"] > 0)
        heading_counts = sum_children(attrs["roles"] & ROLES["heading"] > 0)
        child_chars = sum_children(non_link_chars * (attrs["blocks"] == 1))
        max_child_chars = np.zeros(len(nodes))
        np.maximum.at(max_child_chars, roots, child_chars)
        return {
            "sibling_paragraph_share": average_siblings(
                attrs["roles"] & ROLES["paragraph"] > 0
            ),
            "sibling_titles": title_counts[parent],
            "sibling_headings": heading_counts[parent],
            "headings": heading_counts,
            "parent_sibling_titles": title_counts[parent[parent]],
            "wrappers": attrs["depth"] - attrs["depth"][parent],
            "deeper_than_siblings": attrs["depth"]
            - average_siblings(attrs["depth"], 1 + non_link_chars),
            "parent_share": attrs["chars"] / attrs["chars"][parent],
            "parent_link_density": 1 - (non_link_chars / attrs["chars"])[parent],
            "parent_control_density": (attrs["controls"] / attrs["blocks"])[parent],
            "grandparent_page_share": non_link_chars[parent[parent]]
            / (1 + non_link_chars[roots]),
            "parent_page_share": non_link_chars[parent] / (1 + non_link_chars[roots]),
            "children_text": child_chars / (1 + max_child_chars[roots]),
            "sibling_text": child_chars[parent] / (1 + max_child_chars[roots]),
        }

    def _roots(self) -> np.ndarray:
        return np.searchsorted(self.pages, self.pages, "right") - 1


@dataclass(slots=True)
class _Block:
    """An open block element, with running totals over its closed descendants."""

    tag: str = ""
    place: int = -1
    roles: int = 0
    above: int = 0
    below: int = 0
    doubtful: int = 0
    tokens: int = 0
    cue: int = 0
    depth: int = 0
    start: int = 0
    first_tag: int = 0
    first_control: int = 0
    link_chars: int = 0
    stops: int = 0
    blocks: int = 0
    children: list[int] = field(default_factory=list)


class _TreeBuilder:
    """Builds node lists from HTML tags, closing elements implicitly as browsers do."""

    def __init__(self):
        self.parents: list[int] = []
        self.texts: list[str | None] = []
        self.facts: list[tuple] = []
        self._open: list[tuple[str, bool, bool, int]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[_Block] = []
        self._run: list[str] = []
        self._linked = self._unseen = False
        self._run_link_chars = self._chars = self._tags = self._controls = 0
        self._names: dict[str, AttributeHints] = {}
        # Boilerplate roles of the open inline elements, and those spanning the entire text run.
        self._inline_roles = 0
        self._run_roles = BOILERPLATE_ROLES

    def add_page(self, page: str) -> int:
        """Parse a page, append its nodes and return the number of nodes added."""
        initial_count = len(self.parents)
        self._blocks, self._chars, self._tags = [_Block()], 0, 0
        parts = _MARKUP.split(page.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(0)
        self._close_block()
        return len(self.parents) - initial_count

    def _add_text(self, text: str) -> None:
        if self._unseen:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._run.append(text)
        if self._run_roles and text.strip():
            self._run_roles &= self._inline_roles
        if self._linked:
            self._run_link_chars += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        self._tags += 1
        self._controls += tag in _CONTROL_TAGS
        if tag == "br":
            return self._add_text(" ")
        if tag in _NEVER_OPENED_TAGS or (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            return
        if (hints := self._names.get(attributes)) is None:
            hints = self._names[attributes] = parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._blocks[-1].place)
        elif tag == "a":
            self._end_tag("a")
        self._places[tag].append(len(self._open))
        self._open.append((tag, self._linked, self._unseen, self._inline_roles))
        if tag in _BLOCK_TAGS:
            self._finish_run()
            self._open_block(
                tag, hints.roles | self._inline_roles | TAG_ROLES.get(tag, 0), hints
            )
        self._inline_roles = (
            0
            if tag in _BLOCK_TAGS
            else self._inline_roles | hints.roles & BOILERPLATE_ROLES
        )
        self._linked |= tag == "a" and "href" in attributes.lower()
        self._unseen |= hints.hidden or tag in _NON_TEXT_TAGS
        if tag == "hr":
            self._end_tag(tag)

    def _end_tag(self, tag: str) -> None:
        """Handle an end tag. An inline end tag cannot close blocks opened inside its element."""
        if tag in _HEADING_TAGS and self._blocks[-1].tag in _HEADING_TAGS:
            tag = self._blocks[-1].tag
        stack_indices = self._places.get(tag)
        if stack_indices and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or stack_indices[-1] >= self._blocks[-1].place
        ):
            self._close_from(stack_indices[-1])
        elif tag in ("p", "br"):
            self._add_text(" ")

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, self._linked, self._unseen, self._inline_roles = self._open.pop()
            if self._places[tag].pop() == self._blocks[-1].place:
                self._close_block()

    def _open_block(
        self, tag: str, roles: int, hints: AttributeHints = AttributeHints()
    ) -> None:
        parent = self._blocks[-1]
        role_masks = (
            roles,
            parent.above | parent.roles,
            roles,
            parent.doubtful | hints.doubtful,
        )
        nearest_hints = (
            hints.tokens or parent.tokens,
            _resolve_content_cue(roles, parent.cue),
        )
        position = (parent.depth + 1, self._chars, self._tags, self._controls)
        self._blocks.append(
            _Block(tag, len(self._open) - 1, *role_masks, *nearest_hints, *position)
        )

    def _finish_run(self) -> None:
        """Flush the buffered text run into an anonymous block alongside its sibling blocks."""
        if self._run:
            self._open_block("", 0)
            self._close_block()

    def _close_block(self) -> None:
        block, text = self._blocks[-1], None
        if block.children:
            self._finish_run()
        else:
            text = " ".join("".join(self._run).split())
            block.link_chars = min(self._run_link_chars, len(text))
            block.stops, block.blocks = text.count(".") + text.count(","), 1
            if self._run_roles:
                block.roles |= self._run_roles
                block.cue = _resolve_content_cue(block.roles, block.cue)
            self._run, self._run_link_chars, self._run_roles = [], 0, BOILERPLATE_ROLES
            self._chars += len(text)
        self._blocks.pop()
        if text == "":
            return
        is_wrapper = len(block.children) == 1 and not block.roles & (
            CONTENT_ROLES | BOILERPLATE_ROLES
        )
        node = block.children[0] if is_wrapper else self._add_node(block, text)
        if self._blocks:
            parent = self._blocks[-1]
            parent.children.append(node)
            parent.below |= block.below
            parent.link_chars += block.link_chars
            parent.stops += block.stops
            parent.blocks += block.blocks

    def _add_node(self, block: _Block, text: str | None) -> int:
        node = len(self.parents)
        for child in block.children:
            self.parents[child] = node
        self.parents.append(-1)
        self.texts.append(text)
        num_chars = self._chars - block.start
        num_tags = self._tags - block.first_tag
        role_masks = (
            block.roles,
            block.above,
            block.below,
            TAG_ROLES.get(block.tag, 0),
            block.doubtful,
        )
        context = (block.tokens, block.cue, block.depth, block.start)
        num_controls = self._controls - block.first_control
        totals = (
            num_chars,
            block.link_chars,
            block.stops,
            num_tags,
            num_controls,
            block.blocks,
        )
        self.facts.append((*role_masks, *context, *totals))
        return node


def _resolve_content_cue(roles: int, inherited_cue: int) -> int:
    """Return 1 for content, -1 for boilerplate, 0 for both, or ``inherited_cue`` for neither."""
    if not roles & (CONTENT_ROLES | BOILERPLATE_ROLES):
        return inherited_cue
    return bool(roles & CONTENT_ROLES) - bool(roles & BOILERPLATE_ROLES)
