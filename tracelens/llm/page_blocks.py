"""Blocks of text of a web page, with their places in the page's element tree."""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object canvas math audio video title textarea select".split())
#: Elements around the main text.
FRAME = frozenset("nav footer aside form button dialog menu label fieldset".split())
#: Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new paragraph or item of a list or table closes, and those it never reaches beyond.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
INSIDE = frozenset("html body article main section div ul ol dl table blockquote td th li nav aside footer header form figure".split())
#: Words in class names and ids of parts that are not the main text.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer masthead cookie cookies consent notice notices notification popup modal overlay comment comments "
    "reply replies disqus respond share sharing social related recommended newsletter subscribe subscription signup login "
    "pagination pager toolbar widget".split()
)
#: Words that only say what kind of element carries the words before them, and words that begin a mere state.
CARRIERS = frozenset("area bar block body box buttons container content inner item items left link links list panel right row section slot text top wrap wrapper".split())
STATES = frozenset("has is no not with without show hide".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())

#: Elements nested deeper than this share the path of the one above them.
DEPTH = 40

_PART = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>(?:.*?</(?P=raw)\s*>|.*)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "path", "children", "content", "main")

    def __init__(self, tag: str, path: str, content: bool, main: bool):
        self.tag, self.path, self.content, self.main, self.children = tag, path, content, main, 0


def _names_frame(name: str) -> bool:
    """Whether a class name or id means a menu, advert or the like, as ``cookie-bar`` does, but not ``has-sidebar`` or ``social-history``."""
    words = [w.lower() for w in _WORDS.findall(name)]
    while len(words) > 1 and words[-1] in CARRIERS:
        words.pop()
    return bool(words) and words[0] not in STATES and words[-1] in FRAME_WORDS


def _labels(attributes: str) -> tuple[str, bool]:
    """Class names and id as part of the element's label, and whether they mark something else than main text."""
    label, frame = "", False
    for name, *values in _NAMES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            label += "." + re.sub(r"[\d\s/:]+", "-", value)
            frame |= any(map(_names_frame, value.split()))
        elif name == "role":
            frame |= value.lower() in FRAME_ROLES
        else:
            frame |= name == "hidden" or value.lower() == "true"
    return label, frame


def page_blocks(html: str) -> list[tuple[str, str, bool]]:
    """Path, text and standing of each block of a page, in page order.

    A path lists the elements from the root, each as its place among its
    siblings and its label. Blocks in menus, forms, comments and the like stand
    outside the content. If part of the page is marked as its article or main
    part, only blocks there are content.
    """
    blocks: list[tuple[str, str, bool, bool]] = []
    stack = [_Element("", "", True, False)]
    parts: list[str] = []
    # Tag of a marked inline element, such as an advert within a sentence, and how many of that tag are open.
    muted, open_muted = "", 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            here = stack[-1]
            blocks.append((here.path, text, here.content, here.main))

    for part in _PART.finditer(html):
        text, tag = part["text"], part["tag"]
        if text is not None:
            if not muted:
                parts.append(text)
        elif tag is not None:
            tag = tag.lower()
            if tag in INLINE:
                if tag in VOID:
                    continue
                if muted == tag:
                    open_muted += -1 if part["end"] else 1
                    muted = muted if open_muted else ""
                elif not muted and not part["end"] and part["attributes"] and _labels(part["attributes"])[1]:
                    muted, open_muted = tag, 1
                continue
            if tag == "br":
                parts.append(" ")
                continue
            close_block()
            # An inline element that is never closed ends with its block.
            muted = ""
            if part["end"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        break
                    if tag not in INSIDE and stack[depth].tag in INSIDE:
                        break
                continue
            if tag in VOID:
                continue
            closes = CLOSED_BY.get(tag, {"p"})
            while stack[-1].tag in closes:
                stack.pop()
            parent = stack[-1]
            label, frame = _labels(part["attributes"]) if part["attributes"] else ("", False)
            # The names of an article tell what it is about, not that it is something else.
            frame = frame and tag not in ("article", "main", "html", "body")
            outside = frame or tag in HIDDEN or tag in FRAME or tag == "header" and not parent.main
            main = parent.main or tag in ("article", "main") and not outside
            path = f"{parent.path}/{parent.children}:{tag}{label}" if len(stack) <= DEPTH else parent.path
            parent.children += 1
            stack.append(_Element(tag, path, parent.content and not (outside and tag not in ("html", "body")), main))
    close_block()
    any_main = any(content and main for _, _, content, main in blocks)
    return [(path, text, content and (main or not any_main)) for path, text, content, main in blocks]
