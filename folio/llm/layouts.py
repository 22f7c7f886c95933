"""Labelled pages to learn from: layouts put together at random, whose main text is marked.

All pages and their texts are made up. An element with the attribute ``data-main="main-text"``
holds main text, everything else on the page is furniture. On many pages the names of elements tell
nothing, as with generated, layout or foreign ones, so only the text, its links and its place do.
"""

from __future__ import annotations

from random import Random

MARK = "main-text"
_MARK = f' data-main="{MARK}"'
_SYLLABLES = "ba der lin to mar en shu pe ra ti on gel ver so na qui".split()

#: Class or id words in use for each sort of furniture, and the elements that may hold it.
FURNITURE = {
    "menu": ("nav navbar menu main-menu navigation breadcrumb breadcrumbs topnav", "nav div ul"),
    "header": ("header site-header masthead banner topbar branding logo", "header div"),
    "footer": ("footer site-footer copyright colophon bottom legal", "footer div"),
    "sidebar": ("sidebar aside side right-col related related-posts widget recommended popular more-stories", "aside div section"),
    "notice": ("cookie cookie-notice consent notice alert popup modal gdpr message paywall", "div section p"),
    "advert": ("ad ads advert advertisement sponsored promo promotion banner-ad adsense", "div aside section p"),
    "form": ("form newsletter subscribe signup search login contact-form", "form div"),
    "comments": ("comments comment comment-list discussion responses replies reader-comments disqus", "section div ol"),
    "share": ("share social share-buttons tags byline-meta tools", "div ul p"),
}
_MAIN = (
    ["<article>", "<main>", "<main><article>", '<article class="post">', '<div role="main">']
    + [f'<div class="{c}">' for c in "content post-content article-body entry-content story-body main-text post text body".split()]
    + [f'<div id="{c}">' for c in "content main article story".split()]
    + ['<section class="article">', "<div>", "<section>"]
)


#: Share of pages without telling names, and beginnings of names that such pages use.
UNNAMED_PAGES = 0.5
_UNTELLING = "css- sc- col-md- jss box- _ w- contenido inhalt cuerpo bloque spalte zone caja".split()


def _untelling(random: Random) -> str:
    """An attribute that says nothing about what an element holds, or none."""
    name = random.choice(_UNTELLING) + random.choice(["", str(random.randint(1, 99)), random.choice(_SYLLABLES)])
    return random.choice(["", f' class="{name}"', f' class="{name}"', f' id="{name}"'])


def _words(random: Random, n: int) -> str:
    words = ("".join(random.choices(_SYLLABLES, k=random.randint(1, 4))) for _ in range(n))
    text = " ".join(w + random.choice(["", "", "", "", "", ",", "."]) for w in words)
    return text.capitalize() + random.choice([".", ".", ".", "", "!"])


def _links(random: Random, n: int) -> str:
    item = random.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<p><a href='/x'>{}</a></p>"])
    links = "".join(item.format(_words(random, random.randint(1, 5))) for _ in range(n))
    return f"<ul>{links}</ul>" if item.startswith("<li") else links


def _furniture(random: Random, sort: str, named: bool = True) -> str:
    names, tags = FURNITURE[sort]
    tag, name = random.choice(tags.split()), random.choice(names.split())
    # An element that says by itself what it is often has no name.
    plain = tag in ("nav", "header", "footer", "aside", "form") and random.random() < 0.5
    attributes = "" if plain else f' {random.choice(["class", "class", "id"])}="{name}"'
    # Without a name only short or linked text can be told from an article, so long furniture keeps its name.
    unnamed = not named and sort in ("menu", "share", "header", "footer", "sidebar", "form")
    attributes, most = (_untelling(random), 8) if unnamed else (attributes, 60)
    paragraph = lambda low, high: f"<p>{_words(random, random.randint(low, max(low, min(high, most))))}</p>"
    if sort in ("menu", "share"):
        inside = _links(random, random.randint(3, 12))
    elif sort == "comments":
        reply = random.choice(["<div class='comment'><b>{}</b>{}</div>", "<li>{} {}</li>", "<h4>{}</h4>{}"])
        inside = "".join(reply.format(_words(random, 2), paragraph(3, 60)) for _ in range(random.randint(1, 8)))
    elif sort == "form":
        inside = f"<label>{_words(random, 3)}</label><input name='q'><button>{_words(random, 1)}</button>" + paragraph(2, 15)
    elif sort == "sidebar":
        inside = f"<h3>{_words(random, 2)}</h3>" + random.choice([_links(random, 5), paragraph(5, 40), paragraph(3, 25) * 2])
    else:
        inside = random.choice([_words(random, random.randint(2, min(30, most))), paragraph(2, 40), f"&copy; {_words(random, 8)}"])
    if tag == "p" and "<" in inside:
        tag = "div"  # a paragraph can't hold other blocks
    return f"<{tag}{attributes}>{inside}</{tag}>"


def _main_text(random: Random, named: bool) -> str:
    parts = [f"<h1{_MARK}>{_words(random, random.randint(2, 12))}</h1>"] if random.random() < 0.9 else []
    for _ in range(random.choice([1, 2, 3, 5, 8, 14])):
        text, sort = _words(random, int(2 ** random.uniform(0, 7.5))), random.random()
        if sort < 0.7:
            parts.append(f"<p{_MARK}>{text}</p>")
        elif sort < 0.78:
            parts.append(f"<p{_MARK}><b>{text}<br>")
        elif sort < 0.84:
            parts.append(f"<h2{_MARK}>{_words(random, 4)}</h2>")
        elif sort < 0.9:
            parts.append(f"<ul{_MARK}><li>{text}</li><li>{_words(random, 6)}</li></ul>")
        elif sort < 0.94:
            parts.append(f"<blockquote{_MARK}><p>{text}</p></blockquote>")
        elif sort < 0.97:
            parts.append(f"<table{_MARK}><tr><td>{text}</td><td>{_words(random, 2)}</td></tr></table>")
        else:
            parts.append(f"<pre{_MARK}>{text}</pre>")
        if random.random() < 0.08:
            parts.append(_furniture(random, random.choice(["advert", "share", "sidebar", "form", "notice"]), named))
    return "".join(parts)


def labelled_page(seed: int) -> str:
    """The HTML of one made-up page; the same seed gives the same page."""
    random = Random(seed)
    named = random.random() >= UNNAMED_PAGES
    some = lambda sorts, most: "".join(_furniture(random, random.choice(sorts), named) for _ in range(random.randint(0, most)))
    start = random.choice(_MAIN) if named else f"<div{_untelling(random)}>" * random.choice([1, 1, 2, 3])
    end = "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(start.replace("><", "> <").split("> ")))
    main = start + _main_text(random, named) + some(["share", "comments", "sidebar"], 1) + end
    before = some(["menu", "header"], 3) + some(["advert", "notice", "form", "sidebar"], 2)
    after = some(["comments", "sidebar", "form", "advert"], 3) + some(["footer", "menu", "notice"], 2)
    wrap = random.choice(["{}{}{}", "<div class='wrapper'>{}{}{}</div>", "{}<div class='row'>{}{}</div>", "<div id='page'>{}{}</div>{}"])
    return f"<!DOCTYPE html><html><head><title>{_words(random, 4)}</title></head><body>{wrap.format(before, main, after)}</body></html>"
