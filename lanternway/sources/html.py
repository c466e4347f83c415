"""A lenient HTML parser that runs on executors, since Spark has no HTML functions."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

from lanternway.functions.text import WHITE_SPACE

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags with an optional end tag: tag -> (open tags it implicitly closes, ancestors to stop at).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "p": ({"p"}, {"div", "li", "td", "th"}),
}


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._tree = TreeBuilder()
        self._open: list[str] = []
        self._tree.start("page", {})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_ENDS:
            self._end_innermost(*_IMPLIED_ENDS[tag])
        self._tree.start(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag in _VOID_TAGS:
            self._tree.end(tag)
        else:
            self._open.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end_innermost({tag}, set())

    def handle_data(self, data: str) -> None:
        self._tree.data(data)

    def finish(self) -> Element:
        self.close()
        self._end_from(0)
        return self._tree.end("page")

    def _end_innermost(self, tags: set[str], scope_tags: set[str]) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth] in scope_tags:
                return
            if self._open[depth] in tags:
                self._end_from(depth)
                return

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._tree.end(self._open.pop())


def parse_page(html: str) -> Element:
    """Parse HTML into an element tree with lowercase names, decoded entities and no comments."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, but Python's parser fails on unknown ones.
    parser.feed(html.replace("<![", "<!"))
    return parser.finish()


def text_of(element: Element) -> str:
    return "".join(element.itertext()).strip(WHITE_SPACE)
