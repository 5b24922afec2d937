"""Language-independent DOM node features for the main text extraction model."""

import numpy as np

from tillbook.llm.html_text.dom import CUE_FLAGS, Node

MAIN_CUES = CUE_FLAGS["article"] | CUE_FLAGS["content"]
BOILERPLATE_CUES = sum(CUE_FLAGS.values()) - MAIN_CUES

# Tags grouped by their role in body text. Any other element is treated as a container.
_ROLE_TAG_GROUPS = (
    "p pre blockquote",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table thead tbody tr td th",
    "figcaption",
)
_ROLE_BY_TAG = {
    tag: role_id
    for role_id, tags in enumerate(_ROLE_TAG_GROUPS, 1)
    for tag in tags.split()
}
_PARAGRAPH, _TITLE = 1, 2
_ROLE_NUMBERS = np.arange(1, len(_ROLE_TAG_GROUPS) + 1)[:, None]
_CUE_BITS = np.array(list(CUE_FLAGS.values()))[:, None]
_INHERITED_BITS = np.array(
    [
        CUE_FLAGS["article"],
        CUE_FLAGS["content"],
        CUE_FLAGS["comments"],
        CUE_FLAGS["header"],
    ]
)[:, None]
# Weight of text under a boilerplate cue when finding the element with the most prose.
_CUED_TEXT_WEIGHT = 0.05


def compute_node_features(nodes: list[Node]) -> np.ndarray:
    """Return one feature row per node: role, subtree text density, attribute cues, depth and sibling statistics."""
    parents = [node.parent for node in nodes]
    depth, inherited_cues, nearest_cues, last_boilerplate = _compute_ancestor_stats(
        nodes
    )
    roles = [_ROLE_BY_TAG.get(node.tag or nodes[node.parent].tag, 0) for node in nodes]
    own_chars = [len(node.text.strip()) for node in nodes]
    prose_chars = _count_prose_chars(nodes, own_chars, roles, nearest_cues)
    chars, linked_chars, node_counts, title_counts, max_subtree_prose = (
        _compute_subtree_stats(nodes, own_chars, roles, prose_chars)
    )
    max_ancestor_prose = prose_chars.copy()
    for index, parent in enumerate(parents):
        max_ancestor_prose[index] = max(
            max_ancestor_prose[index], max_ancestor_prose[parent]
        )

    parent, roles, cues, inherited_cues, nearest_cues = np.array(
        [parents, roles, [n.cues for n in nodes], inherited_cues, nearest_cues]
    )
    chars, linked_chars, node_counts, title_counts = np.array(
        [chars, linked_chars, node_counts, title_counts], float
    )
    link_density = linked_chars / np.maximum(chars, 1)
    page_text_ratio = (chars - linked_chars) / max(chars[0] - linked_chars[0], 1)
    sibling_counts = np.bincount(parent, minlength=len(nodes))[parent]
    max_prose = max(prose_chars)
    page_cues = np.bitwise_or.reduce(cues[inherited_cues & BOILERPLATE_CUES == 0])
    columns = [
        np.array(own_chars) > 0,
        depth,
        chars,
        chars / node_counts,
        link_density,
        page_text_ratio,
        title_counts > 0,
        np.cumsum(roles == _TITLE) > 0,
        np.sign(np.arange(len(nodes)) - prose_chars.index(max_prose)),
        sibling_counts,
        chars / np.maximum(chars[parent], 1),
        chars[parent] / sibling_counts,
        link_density[parent],
        page_text_ratio[parent],
        title_counts[parent] > 0,
        cues & BOILERPLATE_CUES > 0,
        nearest_cues & BOILERPLATE_CUES > 0,
        nearest_cues & MAIN_CUES > 0,
        page_text_ratio[last_boilerplate],
        (inherited_cues & MAIN_CUES == 0) & (page_cues & MAIN_CUES > 0),
    ]
    normalized_prose = np.array(
        [prose_chars, max_ancestor_prose, max_subtree_prose]
    ) / max(max_prose, 1e-9)
    indicators = [
        roles == _ROLE_NUMBERS,
        cues & _CUE_BITS > 0,
        inherited_cues & _INHERITED_BITS > 0,
    ]
    return np.ascontiguousarray(
        np.concatenate([columns, normalized_prose, *indicators]).T
    )


def _compute_ancestor_stats(nodes: list[Node]) -> tuple[list[int], ...]:
    """Return each node's depth and, along its path from the root, all cues, the nearest cues and the last boilerplate node."""
    path_stats = [(0, 0, 0, 0)]
    for index, node in enumerate(nodes[1:], 1):
        depth, inherited_cues, nearest_cues, last_boilerplate = path_stats[node.parent]
        cues = node.cues
        path_stats.append(
            (
                depth + 1,
                inherited_cues | cues,
                cues or nearest_cues,
                index if cues & BOILERPLATE_CUES else last_boilerplate,
            )
        )
    return tuple(map(list, zip(*path_stats, strict=True)))


def _count_prose_chars(
    nodes: list[Node], own_chars: list[int], roles: list[int], nearest_cues: list[int]
) -> list[float]:
    """Count the non-link characters directly in each element or in its child paragraphs, down-weighting boilerplate."""
    prose_chars = [0.0] * len(nodes)
    for node, chars, role, cues in zip(
        nodes, own_chars, roles, nearest_cues, strict=True
    ):
        if chars:
            container = nodes[node.parent].parent if role == _PARAGRAPH else node.parent
            prose_chars[container] += (chars - node.linked_chars) * (
                _CUED_TEXT_WEIGHT if cues & BOILERPLATE_CUES else 1
            )
    return prose_chars


def _compute_subtree_stats(
    nodes: list[Node], own_chars: list[int], roles: list[int], prose_chars: list[float]
) -> tuple[list, ...]:
    """Return each subtree's character, link character, node and title counts, and its maximum prose count per element."""
    chars = own_chars.copy()
    linked_chars = [node.linked_chars for node in nodes]
    node_counts = [1] * len(nodes)
    title_counts = [role == _TITLE for role in roles]
    max_subtree_prose = prose_chars.copy()
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        chars[parent] += chars[index]
        linked_chars[parent] += linked_chars[index]
        node_counts[parent] += node_counts[index]
        title_counts[parent] += title_counts[index]
        max_subtree_prose[parent] = max(
            max_subtree_prose[parent], max_subtree_prose[index]
        )
    return chars, linked_chars, node_counts, title_counts, max_subtree_prose
