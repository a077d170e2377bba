"""Match a host's template against an HTML page and extract the article text from its slots."""

import json
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

from ratingmill.llm.html_tokens import (
    CONTAINERS,
    HEADINGS,
    Element,
    Token,
    normalize_text,
    tokenise,
)

# Text weight multipliers used to select the main slot, based on the enclosing elements.
_TAG_WEIGHTS = {"article": 10, "main": 3, "a": 0.01}
_TEMPLATE_TEXT_WEIGHT = 0.05
_RECORD_TEXT_WEIGHT = 0.05

# Paths below this fraction of the main slot's text diversity hold boilerplate, such as ads.
_MIN_DIVERSITY_RATIO = 0.25

# A repeating class with tags for at least this many elements is a record, e.g. a comment or teaser.
_RECORD_ELEMENTS = 3
_RECORD_TAGS = frozenset({"article", "div", "li"})

# List items and table cells, whose text can legitimately repeat across articles.
_ITEM_TAGS = frozenset({"dd", "dt", "li", "td", "th"})


class Template(NamedTuple):
    """A host's token classes, highest priority first, and the text diversity of each DOM path.

    Each class has an ordered list of `tokens` and a flag for whether it `repeats` within a page.
    """

    classes: list[dict]
    class_of: dict[int, int]
    variety: dict[int, float]


class _Block(NamedTuple):
    """The text between two block boundaries. `slot` identifies its template slot on the page."""

    element: Element
    slot: int
    text: str
    weight: float
    variety: float
    has_fixed_text: bool
    in_record: bool
    is_link: bool


@lru_cache(256)
def read_template(described: str | None) -> Template:
    """Parse a template from a JSON string. Return an empty template for None."""
    spec = json.loads(described or "{}")
    classes = spec.get("classes", [])
    class_of = {
        token: class_id
        for class_id, cls in enumerate(classes)
        for token in cls["tokens"]
    }
    diversity_by_path = {
        entry["path"]: entry["variety"] for entry in spec.get("places", [])
    }
    return Template(classes, class_of, diversity_by_path)


def extract_article_text(page: str, template: Template) -> str:
    """Extract the text in and around the page's highest-weighted slot, excluding boilerplate."""
    tokens = tokenise(page)
    _unmark_content_wrappers(tokens)
    blocks = _extract_blocks(tokens, template)
    slot_weights = Counter()
    for block in blocks:
        slot_weights[block.slot] += block.weight
    if not slot_weights:
        return ""
    main_slot = max(slot_weights, key=slot_weights.get)
    slot_blocks = [block for block in blocks if block.slot == main_slot]
    container = _find_main_container(slot_blocks)
    body = [block for block in slot_blocks if container in block.element.lineage()]
    path_weights = Counter()
    for block in body:
        path_weights[block.element.path] += block.weight
    reference = max(
        body, key=lambda block: (path_weights[block.element.path], block.weight)
    )
    article_blocks = _select_article_blocks(blocks, container, reference)
    return "\n\n".join(
        block.text for block in article_blocks if _is_content(block, reference)
    )


def _select_article_blocks(
    blocks: list[_Block], container: Element, reference: _Block
) -> list[_Block]:
    """Return the blocks of an `<article>` container, or else from headline to last paragraph.

    `reference` is a representative paragraph of the article. Trailing blocks such as lists are
    included until the container changes, since another container indicates unrelated content.
    """

    def get_block_indices(element: Element) -> list[int]:
        return [
            i for i, block in enumerate(blocks) if element in block.element.lineage()
        ]

    indices = get_block_indices(container)
    if container.name == "article":
        return blocks[indices[0] : indices[-1] + 1]
    first = indices[0]
    headline_index = _find_headline_index(blocks[: blocks.index(reference) + 1])
    if headline_index is not None:
        first = headline_index
        ancestors = set(blocks[headline_index].element.lineage())
        indices = get_block_indices(
            next(el for el in container.lineage() if el in ancestors)
        )
    same_path = (i for i in indices if blocks[i].element.path == reference.element.path)
    last = max(
        i for i in same_path if not blocks[i].has_fixed_text or blocks[i] is reference
    )
    last_container = _find_nearest_container(blocks[last])
    while (
        last < indices[-1]
        and _find_nearest_container(blocks[last + 1]) is last_container
    ):
        last += 1
    return blocks[first : last + 1]


def _find_headline_index(blocks: list[_Block]) -> int | None:
    """Return the index of the last `<h1>` block, or None if none qualifies.

    Headings with template text are skipped unless the final block also has template text.
    """
    indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.name == "h1"
        and block.has_fixed_text <= blocks[-1].has_fixed_text
    ]
    return max(indices, default=None)


def _find_nearest_container(block: _Block) -> Element:
    return next(
        el for el in block.element.lineage() if el.name in CONTAINERS - _ITEM_TAGS
    )


def _is_content(block: _Block, reference: _Block) -> bool:
    tag = block.element.name
    if block.element.path == reference.element.path or tag == "h1":
        return True
    if block.in_record > reference.in_record or (block.is_link and tag not in HEADINGS):
        return False
    if tag in _ITEM_TAGS:
        return True
    if block.has_fixed_text and block.variety != reference.variety:
        return False
    return tag in HEADINGS or block.variety >= _MIN_DIVERSITY_RATIO * reference.variety


def _unmark_content_wrappers(tokens: list[Token]) -> None:
    """Clear the boilerplate flag on elements that wrap `<main>`, or a headline and its body."""
    candidates = set()
    for element in {
        token.element for token in tokens if token.element.name in ("h1", "main")
    }:
        ancestors = element.lineage()
        in_main_content = any(el.name in ("article", "main") for el in ancestors)
        for wrapper in (el for el in ancestors if el.is_furniture):
            wrapper.is_furniture = not in_main_content
            candidates.add(wrapper)
    if candidates:
        text_lengths = Counter()
        for token in (tok for tok in tokens if tok.text):
            text_lengths.update(dict.fromkeys(token.element.lineage(), len(token.text)))
        for wrapper in candidates:
            wrapper.is_furniture &= (
                2 * text_lengths[wrapper] <= text_lengths[tokens[0].element]
            )


def _match_valid_classes(
    tokens: list[Token], template: Template
) -> dict[int, tuple[int, int]]:
    """Map token positions to (class ID, offset in class) for the classes valid on this page.

    A class is valid if its tokens appear in complete, ordered runs and each run nests with those of
    all higher-priority classes, meaning one lies between two adjacent tokens of the other.
    """
    positions_by_class = defaultdict(list)
    for position, token in enumerate(tokens):
        if token.id in template.class_of:
            positions_by_class[template.class_of[token.id]].append(position)
    matches = {}
    for class_id, positions in positions_by_class.items():
        expected = template.classes[class_id]["tokens"]
        if [tokens[pos].id for pos in positions] == expected * (
            len(positions) // len(expected)
        ):
            matches.update(
                (pos, (class_id, i % len(expected))) for i, pos in enumerate(positions)
            )
    while (overlapping_id := _find_overlapping_class(matches, template)) is not None:
        matches = {
            pos: match for pos, match in matches.items() if match[0] != overlapping_id
        }
    return matches


def _find_overlapping_class(
    matches: dict[int, tuple[int, int]], template: Template
) -> int | None:
    """Return the lower-priority class of the first pair that overlaps without nesting, if any."""
    stack = []
    for _, (class_id, offset) in sorted(matches.items()):
        if offset == 0:
            stack.append(class_id)
        if stack[-1] != class_id:
            return max(stack[-1], class_id)
        if offset == len(template.classes[class_id]["tokens"]) - 1:
            stack.pop()
    return None


def _extract_blocks(tokens: list[Token], template: Template) -> list[_Block]:
    """Extract blocks outside boilerplate elements. Non-repeating tags and records delimit slots."""
    matches = _match_valid_classes(tokens, template)
    blocks = []
    fragments = []
    slot = 0
    open_records = 0
    multipliers = {None: 1.0}
    for position, token in enumerate(tokens):
        element = token.element
        if element not in multipliers:
            tag_weight = (
                0 if element.is_furniture else _TAG_WEIGHTS.get(element.name, 1)
            )
            multipliers[element] = multipliers[element.parent] * tag_weight
        if token.text is not None and multipliers[element]:
            fragments.append((token, multipliers[element], position in matches))
        elif fragments and token.ends_block:
            blocks.append(_build_block(fragments, slot, open_records > 0, template))
            fragments = []
        if position in matches:
            class_id, offset = matches[position]
            size = len(template.classes[class_id]["tokens"])
            is_record = (
                template.classes[class_id]["repeats"] and size >= 2 * _RECORD_ELEMENTS
            )
            if is_record and element.name in _RECORD_TAGS:
                open_records += (offset == 0) - (offset == size - 1)
                slot = position
            elif not template.classes[class_id]["repeats"] and token.ends_block:
                slot = position
    return [block for block in blocks if block.text]


def _build_block(
    fragments: list[tuple[Token, float, bool]],
    slot: int,
    in_record: bool,
    template: Template,
) -> _Block:
    """Build a block from (text token, weight multiplier, is template text) tuples."""
    element = fragments[0][0].element.block()
    diversity = template.variety.get(element.path, 1.0)
    weight, has_fixed_text, is_link = 0.0, False, True
    for token, multiplier, is_fixed in fragments:
        if not token.text.isspace():
            weight += (
                len(token.text)
                * multiplier
                * (_TEMPLATE_TEXT_WEIGHT if is_fixed else 1)
            )
            has_fixed_text |= is_fixed
            is_link &= token.element.name == "a"
    weight *= diversity * (_RECORD_TEXT_WEIGHT if in_record else 1)
    text = normalize_text("".join(token.text for token, _, _ in fragments))
    return _Block(
        element, slot, text, weight, diversity, has_fixed_text, in_record, is_link
    )


def _find_main_container(slot_blocks: list[_Block]) -> Element:
    """Return the innermost container holding most of a slot's weight, preferring `<article>`."""
    weights = Counter()
    for block in slot_blocks:
        for element in block.element.lineage():
            weights[element] += block.weight
    max_weight = max(weights.values())
    candidates = [
        el
        for el, w in weights.items()
        if el.name in CONTAINERS and w >= 0.8 * max_weight
    ]
    return max(candidates, key=lambda el: (el.name == "article", len(el.lineage())))
