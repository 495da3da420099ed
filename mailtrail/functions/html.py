"""Text of class-selected elements in captured HTML (the publisher-page branch).

For every element whose class list holds the container token (in document order) that has a
descendant whose class list holds the target token, the text content of the first such
descendant: entities decoded, runs of white space made one space, trimmed. Markup is read
leniently with the standard library's ``html.parser``: an element without an end tag ends where
its enclosing element ends, or at the end of the document; a stray end tag is ignored.

This is the per-row helper behind a ``mapInPandas`` step; Spark partitions the pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content (HTML void elements).
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")
_SPACE_RUN = re.compile(r"\s+")


class _Collector:
    __slots__ = ("parts",)

    def __init__(self) -> None:
        self.parts: list[str] = []


class _Element:
    __slots__ = ("tag", "panel", "collector")

    def __init__(self, tag: str, panel: dict | None, collector: _Collector | None) -> None:
        self.tag = tag
        self.panel = panel
        self.collector = collector


class _SelectorParser(HTMLParser):
    def __init__(self, container: str, target: str, icon: frozenset[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.icon = icon
        self.icons = 0
        self.container = container
        self.target = target
        self.stack: list[_Element] = []
        self.panels: list[dict] = []
        self.active: list[_Collector] = []

    def _classes(self, attrs) -> set[str]:
        for name, value in attrs:
            if name == "class":
                return set(t for t in _CLASS_SPLIT.split(value or "") if t)
        return set()

    def _open(self, tag: str, attrs, void: bool) -> None:
        classes = self._classes(attrs)
        if self.icon and tag == "svg" and self.icon <= classes:
            self.icons += 1
        collector = None
        if self.target in classes:
            waiting = [e.panel for e in self.stack if e.panel is not None and e.panel["collector"] is None]
            if waiting:
                collector = _Collector()
                for p in waiting:
                    p["collector"] = collector
        panel = None
        if self.container in classes:
            panel = {"collector": None}
            self.panels.append(panel)
        if void:
            return
        self.stack.append(_Element(tag, panel, collector))
        if collector is not None:
            self.active.append(collector)

    def parse_marked_section(self, i, report=1):
        """Marked sections other than the known ones are comments up to the next '>'."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                for e in self.stack[i:]:
                    if e.collector is not None:
                        self.active.remove(e.collector)
                del self.stack[i:]
                return

    def handle_data(self, data):
        for c in self.active:
            c.parts.append(data)


def read_panels(
    html: str | None, container: str = "e-address", target: str = "anchor-text", icon: frozenset[str] | None = None
) -> tuple[list[str], int]:
    """(texts of the first target descendant of each container element, number of icons).

    Texts stand in document order. Icons are the svg elements that have all classes in ``icon``.
    """
    if html is None:
        return [], 0
    parser = _SelectorParser(container, target, icon)
    parser.feed(html)
    parser.close()
    found = (p["collector"].parts for p in parser.panels if p["collector"] is not None)
    return [_SPACE_RUN.sub(" ", "".join(parts)).strip() for parts in found], parser.icons


def select_texts(html: str | None, container: str = "e-address", target: str = "anchor-text") -> list[str]:
    """Texts of the first target descendant of each container element, in document order."""
    return read_panels(html, container, target)[0]
