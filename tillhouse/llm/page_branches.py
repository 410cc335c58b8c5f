"""Prune one page's portion of a site style tree to the important nodes in its main content branch."""

from dataclasses import dataclass, field

# Raised to the power of a node's style count, this is the fraction of its importance that comes from its contents.
_ATTENUATION = 0.9
# Share of the parent's total score a branch must exceed to be dominant, with and without a title or landmark.
_MARKED_DOMINANCE = 0.6
_UNMARKED_DOMINANCE = 0.8
# Score multiplier for a branch containing a main or article element, applied twice if the article contains the title.
_LANDMARK_BONUS = 20

_LANDMARKS = ("article", "main")
_TEXT_BLOCK_TAGS = ("blockquote", "li", "ol", "p", "pre", "ul")


@dataclass
class Branch:
    """A page node with its site style tree statistics. ``weigh`` computes the aggregates over its subtree."""

    place: int
    parent: int
    tag: str
    furniture: bool
    has_title: bool
    n_styles: int
    chars: float
    presentation: float
    content: float

    branches: list["Branch"] = field(default_factory=list)
    all_chars: float = 0.0
    informative_chars: float = 0.0
    top_content: float = 0.0
    title_importance: float = 0.0
    composite: float = 0.0
    landmarks: int = 0

    @property
    def worth(self) -> float:
        return self.composite * self.all_chars * _LANDMARK_BONUS**self.landmarks

    def weigh(self) -> None:
        """Compute subtree aggregates. Composite importance blends presentation with the contents' mean importance."""
        weighted_chars = self.content * self.chars
        children = self.branches
        self.all_chars = self.chars + sum(child.all_chars for child in children)
        self.informative_chars = weighted_chars + sum(
            child.informative_chars for child in children
        )
        self.top_content = max(
            [self.content, *(child.top_content for child in children)]
        )
        self.title_importance = max(
            [
                self.content * self.has_title,
                *(child.title_importance for child in children),
            ]
        )
        node_landmarks = (self.tag in _LANDMARKS) + (
            self.tag == "article" and self.title_importance > 0
        )
        self.landmarks = max([node_landmarks, *(child.landmarks for child in children)])
        mean_importance = (
            weighted_chars
            + sum(child.composite * child.all_chars for child in children)
        ) / (self.all_chars or 1)
        content_weight = _ATTENUATION**self.n_styles if children else 1
        self.composite = (
            1 - content_weight
        ) * self.presentation + content_weight * mean_importance


def prune(nodes: list[Branch], min_importance: float) -> list[bool]:
    """Return a mask of the main branch's nodes that reach ``min_importance`` times its mean importance.

    ``nodes`` must list parents before children. A table within the branch is kept whole if any part of it is
    important, because its headings and units never vary.
    """
    for node in reversed(nodes):
        node.weigh()
        if node.parent >= 0 and not node.furniture:
            nodes[node.parent].branches.append(node)
    main = nodes[0]
    while dominant := _find_dominant_branch(main, min_importance):
        main = dominant

    keep_mask = [False] * len(nodes)
    stack = [(main, main.content)]
    threshold = min_importance * main.informative_chars / (main.all_chars or 1)
    while stack:
        node, importance = stack.pop()
        keep_mask[node.place] = importance > 0 and importance >= threshold
        in_table = node is not main and node.tag in ("table", "td")
        for child in node.branches:
            child_importance = (
                child.top_content if child.tag == "table" else child.content
            )
            stack.append(
                (child, importance if in_table and child.content else child_importance)
            )
    return keep_mask


def _find_dominant_branch(node: Branch, min_importance: float) -> Branch | None:
    """Return the child branch that contains the node's main content, or None if no single child dominates."""
    if not node.branches or node.tag == "article":
        return None
    best = max(node.branches, key=lambda child: child.worth)
    n_sections = sum(child.tag == "section" for child in node.branches)
    if not best.landmarks and (
        best.tag in _TEXT_BLOCK_TAGS or (best.tag == "section" and n_sections > 1)
    ):
        return None
    total_score = node.content * node.chars + sum(
        child.worth for child in node.branches
    )
    if best.landmarks or best.title_importance >= min_importance:
        return best if best.worth > _MARKED_DOMINANCE * total_score else None
    return (
        best
        if best.worth > _UNMARKED_DOMINANCE * total_score
        and node.title_importance < min_importance
        else None
    )
