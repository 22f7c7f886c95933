"""A small tree of a page's blocks and their text, from HTML of any quality."""

from __future__ import annotations

import re
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([A-Za-z][^\s/>]*)([^>]*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
#: Elements whose content is not text of the page. Those that are never closed hide the rest of it
#: where their content is raw text, and nothing elsewhere.
_RAW = frozenset("script style title textarea iframe noscript".split())
HIDDEN = _RAW | frozenset("head template svg select object canvas audio video annotation annotation-xml".split())
_END_OF = {tag: re.compile(rf"</{tag}(?![A-Za-z0-9-])[^>]*>", re.IGNORECASE) for tag in _RAW}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
#: Formulas run on within a line too, with all their parts; only annotations repeat them as source code.
_INLINE |= frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: What a start tag ends: an open element of its own sort that cannot hold it.
_ENDS = {name: ("p",) for name in "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
_ENDS |= {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that an implied end does not reach beyond.
_HOLDS = frozenset("ul ol dl table td th body html button".split())


class Node:
    """A block element, or with an empty ``tag`` a run of text directly inside one."""

    __slots__ = ("tag", "tokens", "parent", "text", "linked")

    def __init__(self, tag: str, tokens: str, parent: int, text: str = "", linked: int = 0):
        self.tag, self.tokens, self.parent, self.text, self.linked = tag, tokens, parent, text, linked


def _tokens(attributes: str) -> str:
    """The values of class, id, role and the like in lower case."""
    if "=" not in attributes:
        return ""
    values = ((m[1].lower(), m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes))
    return " ".join(unescape(v) for name, v in values if name in ("class", "id", "role", "itemprop", "data-main")).lower()


def _end_of_hidden(html: str, at: int, tag: str) -> int | None:
    """Where a hidden element ends whose content starts at ``at``; None if it is never closed.

    Elements of its sort may lie inside it, and the raw text of scripts and styles is no markup.
    """
    if tag in _RAW:
        end = _END_OF[tag].search(html, at)
        return end and end.end()
    open_ = 1
    while m := _TOKEN.search(html, at):
        at, name = m.end(), (m[2] or m[5] or "").lower()
        closes = bool(m[1] or m[4])
        if name == tag:
            open_ += -1 if closes else not m[0].endswith("/>")
            if not open_:
                return at
        elif tag == "head" and name == "body" and not closes:
            return m.start()
        elif name in _RAW and not closes:
            at = _end_of_hidden(html, at, name) or len(html)
    return None


def parse(html: str) -> list[Node]:
    """The nodes of a page, parents before children and all in page order; the first is the page itself.

    Character references are decoded, white space within a run of text is one space, and runs
    without visible text are left out. Missing end tags are implied as browsers do; end tags
    without a start are ignored. Scripts, styles, comments and the page's head are no text.
    """
    nodes = [Node("html", "", -1)]
    open_tags: list[tuple[str, int]] = [("html", 0)]  # every open element and the block it belongs to
    pieces: list[str] = []
    linked, at, in_link = 0, 0, 0

    def end_run() -> None:
        nonlocal linked
        if pieces and (text := " ".join(unescape("".join(pieces)).split())):
            nodes.append(Node("", "", open_tags[-1][1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal in_link
        if any(tag not in _INLINE for tag, _ in open_tags[depth:]):
            end_run()
        in_link -= sum(tag == "a" for tag, _ in open_tags[depth:])
        del open_tags[depth:]

    def add_text(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if in_link else 0

    while True:
        m = _TOKEN.search(html, at)
        if m is None:
            add_text(html[at:])
            end_run()
            return nodes
        if m.start() > at:
            add_text(html[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in HIDDEN:
            end = None if m[0].endswith("/>") and tag not in _RAW else _end_of_hidden(html, at, tag)
            if end is not None:
                at = end
            elif tag in _RAW:
                at = len(html)
            continue
        if tag in ("br", "wbr", "img"):
            add_text(" " if tag == "br" else "")
            continue
        if tag in _VOID:
            if tag == "hr":
                end_run()
            continue
        if tag in ("html", "body"):
            nodes[0].tokens = f"{nodes[0].tokens} {_tokens(m[3] or m[6] or '')}".strip()
            continue
        for ended in _ENDS.get(tag, ()):
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == ended:
                    close(i)
                    break
                if open_tags[i][0] in _HOLDS:
                    break
        if tag in _INLINE:
            in_link += tag == "a"
            open_tags.append((tag, open_tags[-1][1]))
        else:
            end_run()
            nodes.append(Node(tag, _tokens(m[3] or m[6] or ""), open_tags[-1][1]))
            open_tags.append((tag, len(nodes) - 1))
