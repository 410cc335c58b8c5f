"""Single-page heuristics for identifying title and boilerplate nodes.

Site-level entropy cannot detect boilerplate that varies between pages, such as rotating ads and user comments,
or any boilerplate on a host with a single page. These hints cover those cases.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from tillhouse.llm.page_outline import HEADINGS, Block, Node, Outline

# Tags and class, id or role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Words indicating that a name, such as with-sidebar, describes an element's configuration rather than its role.
_MODIFIER_WORDS = frozenset("category enabled free has no tag with without".split())

# Tokenizes names such as cookieNotice or ad-slot1. Letters between digits, as in generated names, are ignored.
_NAME_WORD_PATTERN = re.compile(
    r"(?:(?<![0-9A-Za-z])[a-z]++|[A-Z][a-z]++|[A-Z]++)(?!\d[a-z])"
)
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'? |your )?comments?|responses?|repl(?:y|ies)|leave a (?:comment|reply)|kommentare?"
    r"|commentaires?|comentarios?|advertisement|sponsored(?: \w+)?|anzeige|publicité|publicidad|related \w+)[\W\d]*",
    re.IGNORECASE,
)
_BYLINE_CHARS = 60


class Hint(NamedTuple):
    """A node's ``tag`` (``main`` for any element in that role) and its boilerplate (``furniture``) and title flags."""

    tag: str
    furniture: bool
    has_title: bool


def names_furniture(names: tuple[str, ...]) -> bool:
    """Return whether an element's names mark it as hidden or as boilerplate."""
    return "hidden" in names or not _BOILERPLATE_WORDS.isdisjoint(_words(names))


def extract_page_hints(outline: Outline, from_markup: bool = True) -> list[Hint]:
    """Return a hint for each node. If ``from_markup`` is false, only ``has_title`` is populated."""
    title_blocks = {
        i for i, block in enumerate(outline.blocks) if _is_title(block, outline.title)
    }
    title_nodes = {outline.blocks[i].place for i in title_blocks}
    if not from_markup:
        return [
            Hint("", False, node_idx in title_nodes)
            for node_idx in range(len(outline.nodes))
        ]
    spans = _compute_block_spans(outline)
    boilerplate = {
        *_find_declared_boilerplate(outline, spans, title_blocks),
        *_find_comment_nodes(outline, spans, title_blocks),
    }
    tags = (
        "main" if "main" in node.names and node.tag == "div" else node.tag
        for node in outline.nodes
    )
    return [
        Hint(tag, node_idx in boilerplate, node_idx in title_nodes)
        for node_idx, tag in enumerate(tags)
    ]


def _is_title(block: Block, page_title: str) -> bool:
    matches_page_title = (
        block.tag in HEADINGS
        and block.text in page_title
        and 3 * len(block.text) > len(page_title)
    )
    return block.tag == "h1" or matches_page_title


def _compute_block_spans(outline: Outline) -> list[range]:
    """Return the range of block indices covered by each node's subtree."""
    starts = [len(outline.blocks)] * len(outline.nodes)
    ends = [0] * len(outline.nodes)
    for i, block in enumerate(outline.blocks):
        starts[block.place], ends[block.place] = min(starts[block.place], i), i + 1
    for node_idx in range(len(outline.nodes) - 1, 0, -1):
        parent = outline.nodes[node_idx].parent
        starts[parent], ends[parent] = min(starts[parent], starts[node_idx]), max(
            ends[parent], ends[node_idx]
        )
    return list(map(range, starts, ends))


def _find_declared_boilerplate(
    outline: Outline, spans: list[range], title_blocks: set[int]
) -> Iterator[int]:
    """Yield indices of boilerplate nodes, by tag or (unless they wrap the title and most text) by name or caption."""
    chars_before = [0, *accumulate(len(block.text) for block in outline.blocks)]
    titles_before = [
        0,
        *accumulate(i in title_blocks for i in range(len(outline.blocks))),
    ]
    in_article = [False] * len(outline.nodes)
    for node_idx, (node, span) in enumerate(zip(outline.nodes, spans)):
        if node_idx and span:
            words = {node.tag, *_words(node.names)}
            in_article[node_idx] = in_article[
                node.parent
            ] or not _ARTICLE_WORDS.isdisjoint(words)
            is_banner = "header" in words and not in_article[node_idx]
            has_title = titles_before[span.stop] > titles_before[span.start]
            is_wrapper = (
                has_title
                and 2 * (chars_before[span.stop] - chars_before[span.start])
                > chars_before[-1]
            )
            has_caption = not has_title and _has_boilerplate_caption(
                outline, node_idx, span
            )
            is_candidate = (
                is_banner
                or has_caption
                or node.tag == "form"
                or _has_boilerplate_name(node)
            )
            if (
                node.tag in _BOILERPLATE_TAGS
                or "hidden" in node.names
                or (is_candidate and not is_wrapper)
            ):
                yield node_idx


def _has_boilerplate_name(node: Node) -> bool:
    return not (
        _COMMENT_WORDS if node.tag in ("article", "main") else _BOILERPLATE_WORDS
    ).isdisjoint(_words(node.names))


def _has_boilerplate_caption(outline: Outline, node_idx: int, span: range) -> bool:
    """Return whether the node starts with its own boilerplate caption, such as "3 comments"."""
    first = outline.blocks[span.start]
    belongs_to_node = first.place == node_idx or (
        first.tag in HEADINGS and outline.nodes[first.place].parent == node_idx
    )
    return (
        belongs_to_node
        and len(first.text) <= _BYLINE_CHARS
        and bool(_BOILERPLATE_CAPTION_PATTERN.fullmatch(first.text))
    )


def _find_comment_nodes(
    outline: Outline, spans: list[range], title_blocks: set[int]
) -> Iterator[int]:
    """Yield indices of comment nodes: similar, consecutive siblings with bylines, after the start of the article."""
    blocks = outline.blocks
    after_title = range(min(title_blocks, default=-1) + 1, len(blocks))
    first_prose_idx = next(
        (i for i in after_title if len(blocks[i].text) > _BYLINE_CHARS), len(blocks)
    )
    sibling_groups = defaultdict(list)
    for node_idx, node in enumerate(outline.nodes):
        if (
            node.tag in ("article", "div", "li")
            and spans[node_idx]
            and spans[node_idx].start > first_prose_idx
        ):
            sibling_groups[node.parent, node.tag, node.names[:1]].append(node_idx)

    def is_byline(block: Block) -> bool:
        is_plain = block.first_tag == "p" and outline.nodes[block.place].tag != "p"
        return (
            len(block.text) <= _BYLINE_CHARS
            and not is_plain
            and block.tag not in ("h1", "h2", "h3", "td", "th")
        )

    for siblings in sibling_groups.values():
        posts = [spans[node_idx] for node_idx in siblings]
        is_contiguous = len(posts) > 1 and all(
            post.stop == next_post.start for post, next_post in pairwise(posts)
        )
        has_bylines = any(
            all(len(post) > 1 and is_byline(blocks[post[end]]) for post in posts)
            for end in (0, -1)
        )
        if is_contiguous and has_bylines:
            yield from (
                node_idx
                for node_idx, post in zip(siblings, posts)
                if title_blocks.isdisjoint(post)
            )


@lru_cache(4096)
def _words(names: tuple[str, ...]) -> frozenset[str]:
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return frozenset(
        word
        for words in tokenized_names
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )
