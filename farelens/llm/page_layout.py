"""Parse a web page into a tree of containers and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

_CONTAINER_TAGS = frozenset("article div main section td".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre td th".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _PROSE_TAGS,
    """address aside caption center dd details dialog dl dt fieldset figcaption figure footer form
    header hgroup legend li menu nav ol summary table tbody tfoot thead tr ul""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form iframe menu nav noscript object script select
    style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus foot footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Class/id keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier names such as "layout-with-sidebar", which describe an element's state, not its role.
_STATE_NAME_RE = re.compile(
    r"(?i)(?:(?:.*[-_])?(?:has|with|without|no)|is|tag|category)[-_]"
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_RE = re.compile(r"[a-zA-Z]*\d+[a-zA-Z][a-zA-Z\d]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references with thousands of digits exceed Python's int conversion limit.
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,}")
_INHERITED_SHARE = 0.6
_SIBLING_SHARE = 0.25


@dataclass(slots=True)
class _Container:
    parent: int
    step: str
    score: float = 0.0


@dataclass(slots=True)
class _Element:
    tag: str
    container: int
    noise: bool
    position: tuple[int, int] = (0, 0)


class PageLayout(HTMLParser):
    """HTML parser that collects non-boilerplate text blocks and scores their containers.

    A container's score is the length of its own non-link text plus a fraction of each child
    container's score. An ``article`` inherits its children's scores in full.

    A page-wide form or a class such as "sidebar-right" can cause a whole article to be classified
    as boilerplate. If no article or headline remains, the page is parsed again, exempting the
    ancestors of the first article headline from boilerplate detection.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self._read(html, wrappers=frozenset())
        if self._around_headline and not self._has_article:
            self._read(html, wrappers=self._around_headline)

    def _read(self, html: str, wrappers: frozenset[tuple[int, int]]) -> None:
        self.reset()
        self._wrappers, self._around_headline, self._has_article = (
            wrappers,
            frozenset(),
            False,
        )
        self._containers = [_Container(-1, "body")]
        self._blocks: list[tuple[int, str]] = []
        self._open = [_Element("body", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._unlinked = 0
        self.feed(_OVERLONG_CHARREF_RE.sub("&#0", html))
        self.close()
        self._end_block()
        for container in reversed(self._containers[1:]):
            parent = self._containers[container.parent]
            weight = 1 if parent.step.startswith("article") else _INHERITED_SHARE
            parent.score += weight * container.score

    def best_path(self) -> str | None:
        """Return the top-scoring container's path (first on ties), or None if there is no text."""
        index = max(
            range(len(self._containers)), key=lambda i: self._containers[i].score
        )
        segments = []
        while index >= 0:
            segments.append(self._containers[index].step)
            index = self._containers[index].parent
        return " ".join(reversed(segments)) if self._blocks else None

    def text_under(self, paths: Iterable[str]) -> str:
        """Return the text under the first matching path, falling back to ``best_path``."""
        selected = next(
            filter(None, map(self._on_path, (*paths, self.best_path() or "body")))
        )
        for index, container in enumerate(self._containers):
            if container.parent in selected:
                selected.add(index)
        return " ".join(
            text
            for container_index, text in self._blocks
            if container_index in selected
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._open_tags[self._open.pop().tag] -= 1

        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        is_main = "main" in (tag, attributes.get("role"))
        is_boilerplate = parent.noise and not is_main or self._is_noise(tag, attributes)
        is_boilerplate = is_boilerplate and self.getpos() not in self._wrappers
        if tag in ("article", "h1"):
            self._note_article(tag, is_boilerplate)
        container_index = parent.container
        if (
            tag in _CONTAINER_TAGS
            and not is_boilerplate
            and (segment := _path_segment(tag, attributes)) != "section"
        ):
            container_index = len(self._containers)
            self._containers.append(_Container(parent.container, segment))
        if tag in _BLOCK_TAGS or tag == "a" or is_boilerplate:
            self._open.append(
                _Element(tag, container_index, is_boilerplate, self.getpos())
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags.get(tag):
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1].tag in _BLOCK_TAGS:
                    self._end_block()
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].noise:
            self._text.append(data)
            if not self._open_tags.get("a"):
                self._unlinked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i)

    def _note_article(self, tag: str, is_boilerplate: bool) -> None:
        if not is_boilerplate:
            self._has_article = True
        elif (
            tag == "h1" and self._open_tags.get("article") and not self._around_headline
        ):
            if not any(
                self._open_tags.get(other_tag)
                for other_tag in _BOILERPLATE_TAGS - {"form"}
            ):
                self._around_headline = frozenset(
                    element.position for element in self._open
                )

    def _on_path(self, path: str) -> set[int]:
        """Return the indices of the containers that match ``path``.

        A path ending in a bare tag is ambiguous, so its low-scoring matches are dropped.
        """
        segments, depths = path.split(" "), {0: 1}
        for index, container in enumerate(self._containers):
            parent_depth = depths.get(container.parent, len(segments))
            if (
                parent_depth < len(segments)
                and segments[parent_depth] == container.step
            ):
                depths[index] = parent_depth + 1
        scores = {
            i: self._containers[i].score for i in depths if depths[i] == len(segments)
        }
        min_score = (
            _SIBLING_SHARE * max(scores.values(), default=0)
            if segments[-1].isalpha()
            else 0
        )
        return {index for index, score in scores.items() if score >= min_score}

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            element = self._open[-1]
            # Treat link-only blocks outside prose tags as navigation and skip them.
            if text and (self._unlinked or element.tag in _PROSE_TAGS):
                self._blocks.append((element.container, text))
                self._containers[element.container].score += self._unlinked
            self._text, self._unlinked = [], 0

    def _is_noise(self, tag: str, attributes: dict[str, str]) -> bool:
        in_article = self._open_tags.get("article")
        if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
            return True
        if not attributes:
            return False
        # Heading ids are generated from the heading text, so they do not indicate a role.
        names = (
            attributes.get("class", "")
            + " "
            + ("" if tag in _PROSE_TAGS else attributes.get("id", ""))
        )
        words = {
            word.lower()
            for name in names.split()
            if not _STATE_NAME_RE.match(name)
            for part in re.split(r"[\W_]", name)
            if not _GENERATED_NAME_RE.match(part)
            for word in _NAME_WORD_RE.findall(part)
        }
        return bool(
            words & _BOILERPLATE_WORDS
            or ("header" in words and not in_article and not words & _ARTICLE_WORDS)
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )


def _path_segment(tag: str, attributes: dict[str, str]) -> str:
    """Build a path segment from a tag and its classes (or else id) that are stable across pages."""
    stable_names = {
        name
        for name in (attributes.get("class") or attributes.get("id", ""))
        .lower()
        .split()
        if not _STATE_NAME_RE.match(name) and not any(map(str.isdigit, name))
    }
    return ".".join([tag, *sorted(stable_names)])
