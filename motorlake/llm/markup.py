"""Parse HTML into blocks of visible text, annotated with structural metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: block-level elements, void elements, and elements with no readable text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 512


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item.

    ``path`` lists the ids of the enclosing block elements from outermost to innermost, and ``tag``
    is the innermost one's tag name. ``article`` and ``main`` are the ids of the enclosing article
    and main elements, or 0 if absent.
    """

    text: str
    tag: str
    path: list[int]
    article: int
    main: int
    is_furniture: bool
    is_links: bool


BLOCK_SCHEMA = (
    "struct<text: string, tag: string, path: array<int>, article: int, main: int,"
    " is_furniture: boolean, is_links: boolean>"
)


def page_blocks(html: str) -> list[Block]:
    """Parse HTML into ordered blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Browsers treat marked sections such as <![if IE]> as comments; HTMLParser would reject them.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.finish()


@dataclass(slots=True)
class _Element:
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = "body"
    path: tuple[int, ...] = ()
    furniture: tuple[int, ...] = ()
    article: int = 0
    main: int = 0
    is_unseen: bool = False
    is_link: bool = False


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element()]
        self._count = 0
        self._headers: set[int] = set()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._link_chars = 0
        self._after_break = False
        self._blocks: list[tuple[str, _Element, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
            self._end_block()
        if tag not in _VOID_TAGS:
            del self._open[_MAX_DEPTH:]
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching open element, if any. Inline end tags never close a block element."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if self._open[depth].tag in _BLOCK_TAGS and not (
                is_block or tag in _NON_CONTENT_TAGS
            ):
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._holder, self._after_break = element, False
            self._link_chars += element.is_link * len(data.strip())

    def finish(self) -> list[Block]:
        """Flush pending text and return the blocks with their boilerplate flags resolved.

        Elements that wrap the page's content are not treated as boilerplate, even if marked as
        such. Examples are a form or a "sidebar-left" layout around ``<main>``, around an article
        with the headline, or around the headline and most of the text.
        """
        self._end_block()
        text_lengths = Counter()
        for text, container, _ in self._blocks:
            text_lengths.update(dict.fromkeys((0, *container.furniture), len(text)))
        wrapper_ids = set()
        for _, elem, _ in self._blocks:
            for element_id in elem.furniture:
                is_large = (
                    2 * text_lengths[element_id] > text_lengths[0]
                    and element_id not in self._headers
                )
                if element_id < elem.main or (
                    elem.block_tag == "h1" and (element_id < elem.article or is_large)
                ):
                    wrapper_ids.add(element_id)

        def is_boilerplate(elem: _Element) -> bool:
            is_headline = elem.block_tag == "h1" and max(elem.article, elem.main) > 0
            return not (is_headline or wrapper_ids.issuperset(elem.furniture))

        return [
            Block(
                text,
                elem.block_tag,
                list(elem.path),
                elem.article,
                elem.main,
                is_boilerplate(elem),
                is_links,
            )
            for text, elem, is_links in self._blocks
        ]

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        self._count += 1
        element_id = self._count
        is_block = tag in _BLOCK_TAGS
        role = attrs.get("role", "").lower()
        if tag == "header":
            self._headers.add(element_id)
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
        class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
        if is_article or not is_block:
            # Match whole names: "tag-cookies" on an article or "hljs-comment" in code is not boilerplate.
            names = class_and_id.split()
        else:
            names = _NAME_WORD_PATTERN.findall(
                _LAYOUT_NAME_PATTERN.sub("", class_and_id)
            )
        is_boilerplate = not (is_main or tag in ("html", "body")) and (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, names))
            or (tag == "article" and parent.article > 0)
        )
        is_ignored = (
            tag in _NON_CONTENT_TAGS
            or (is_boilerplate and not is_block)
            or (tag not in ("html", "body") and _is_hidden(attrs))
        )
        return _Element(
            tag=tag,
            block_tag=tag if is_block else parent.block_tag,
            path=(*parent.path, element_id) if is_block else parent.path,
            furniture=(
                (*parent.furniture, element_id) if is_boilerplate else parent.furniture
            ),
            article=parent.article or is_article * element_id,
            main=parent.main or is_main * element_id,
            is_unseen=parent.is_unseen or is_ignored,
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
        )

    def _line_break(self) -> None:
        """Treat one ``<br>`` as whitespace. Two in a row end the block, as some pages intend."""
        self._pieces.append(" ")
        if self._after_break:
            self._end_block()
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append(
                (text, self._holder, 3 * self._link_chars > 2 * len(text))
            )
        self._pieces, self._link_chars = [], 0


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or (
            "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
        )
    )
