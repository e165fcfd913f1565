"""Main text of web pages as the best-scoring stretch of the page.

A page is read as a row of words and tags. Words in surroundings that hold main text on
labelled pages score positive, tags score negative, and so do words in surroundings that hold
menus, notices and the like. Tags of links and list items cost the more, the denser they stand
beside the main text of labelled pages, and words as "copyright" or "newsletter", the more often
they stand there. So menus and footers lose whatever they are named. The stretch of blocks with
the highest sum, found in one scan, is the content region; its text without what stands in
surroundings beside the main text is the page's main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import text_function

#: Labelled pages that the weights are fitted on at most.
SAMPLE = 500
TAG_COST = 0.05
#: Tags that tell lists of links from prose. They cost a word at most, so lists of sentences and links inside them stay.
LISTING = {"a", "li"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What a word beside the main text counts; little, as it may stand between two parts of an article and is left out anyway.
BESIDE_COST = 0.05

#: Words of menus, footers and sign-ups. They count against a block, not by themselves: inside the region they stay.
FURNITURE = {
    "about", "©", "contact", "cookie", "cookies", "copyright", "faq", "home", "imprint", "login", "logout", "menu", "newsletter", "newsletters", "next",
    "previous", "privacy", "register", "reserved", "rights", "search", "share", "signup", "sitemap", "subscribe", "terms", "unsubscribe",
}
FURNITURE_COST = 4.0
WORD = re.compile(r"\w+|©")

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>|<[!?][^>]*>|[^<]++|<""", re.S)
#: The same where no tag can follow, as no ``>`` is left.
REST = re.compile(r"()()()(?:[^<]++|<)")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose text is never read; without an end tag those of ``RAW`` go on to the page's end, the others hold nothing.
RAW = {"script", "style", "title", "textarea", "iframe"}
UNREAD = {"script", "style", "title", "noscript", "template", "svg", "textarea", "iframe", "head", "select", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open one of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
#: Element and class names that stand for something other than main text before any page is seen.
BESIDE = {
    "nav", "footer", "aside", "form", "header", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "ad", "ads", "advert", "adverts",
    "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share",
    "social", "related", "comment", "comments", "disqus", "replies", "copyright", "search", "login", "complementary", "contentinfo", "dialog", "alert",
}
MAIN = {"article", "main"}
#: A class with one of these speaks of what the element has or lacks, not of what it is: no-sidebar, with-search.
HAVING = {"no", "not", "non", "with", "without", "has", "have", "hide", "show"}
#: Words at the end of a class that only say that it is some box: footer-links, sidebar-left.
BOX = {"area", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "inner", "left", "links", "list", "right", "section", "top", "widget", "wrap", "wrapper"}
#: Elements that may stand in a page's head; any other one ends it.
IN_HEAD = {"base", "link", "meta"}
#: Elements that stand beside the main text however long they are.
LANDMARKS = {"nav", "footer", "aside"}
#: Elements that hold anything; a telling name around them, not they, accounts for text beside the main text.
PLAIN = {"div", "section", "span", "p", "ul", "ol", "li", "table", "tbody", "tr", "td"}


def _names(element: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role; a listed word only where the class is named after it."""
    if "=" not in attributes or element in ("html", "body"):
        return (element,)
    names = [element]
    for one in " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower().split():
        words = re.findall(r"[a-z]+", one)
        last = next((w for w in reversed(words) if w not in BOX), "")
        names += [w for w in words if w not in BESIDE or w == last and not HAVING & set(words)]
    return tuple(names)


def pieces(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Tags and texts in order: ``("tag" or "break" or "text", content, names of the open elements)``.

    Names are element names and the words of class, id and role. An element that holds most of
    the page's words and its heading wraps the page, so names of ``BESIDE`` don't count on it.
    Unclosed and stray tags are handled as browsers do for the head, paragraphs, items and cells;
    a stray end tag closes nothing.
    """
    opened: list[tuple[str, int]] = []
    parents, names, words, headed = [0], [()], [0], [False]
    row: list[tuple[str, str, int]] = []
    at, size, last, unclosed, within = 0, len(page), page.rfind(">"), set(), Counter()

    def close() -> str:
        name = opened.pop()[0]
        within[name] -= 1
        return name

    while at < size:
        m = (TOKEN if at < last or page.startswith("<!--", at) else REST).match(page, at)
        at = m.end()
        name = (m[2] or "").lower()
        inner = opened[-1][1] if opened else 0
        if not name:
            if m[0][:2] not in ("<!", "<?") or m[0] == "<":
                n = len(m[0].split())
                if n and opened and opened[-1][0] == "head":
                    close()
                    inner = opened[-1][1] if opened else 0
                words[inner] += n
                row.append(("text", m[0], inner))
            continue
        if not m[1]:
            if name in UNREAD and name != "head" and not m[3].endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{name}\s*>", re.I).search(page, at)
                if not end:
                    unclosed.add(name)
                at = end.end() if end else size if name in RAW else at
                continue
            ending = CLOSES.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set()) | ({"head"} if name not in IN_HEAD else set())
            while opened and opened[-1][0] in ending | (INLINE if any(x[0] in ending for x in opened[-4:]) else set()):
                close()
            if name not in VOID:
                parents.append(opened[-1][1] if opened else 0)
                names.append(_names(name, m[3]))
                words.append(0)
                headed.append(name == "h1" or name in MAIN)
                opened.append((name, len(parents) - 1))
                within[name] += 1
        elif within[name]:
            while close() != name:
                pass
        row.append(("tag" if name in INLINE else "break", name, opened[-1][1] if opened else 0))
    for i in range(len(parents) - 1, 0, -1):
        words[parents[i]] += words[i]
        headed[parents[i]] |= headed[i]
    around: list[tuple[str, ...]] = [()]
    for i in range(1, len(parents)):
        own = names[i]
        if 2 * words[i] > words[0] and headed[i] == headed[0] and own[0] not in LANDMARKS:
            own = tuple(x for x in own if x not in BESIDE)
        around.append(tuple(dict.fromkeys(around[parents[i]] + own)))
    for kind, content, i in row:
        yield kind, content, around[i]


def fit(pages: list[str]) -> dict[str, float]:
    """Scores of words by the names around them and of tags, from pages that mark their main text by ``article`` or ``main``.

    Each name gets the log-odds that a word near it is main text; ``BESIDE`` gives those names
    a start against it. Names seen on no page have no score, and inline elements never have one.
    Tags of ``LISTING``, as ``<a>``, get the log of how much denser they stand beside main text, per word.
    """
    inside, outside = Counter({x: 1 for x in MAIN}), Counter({x: 200 for x in BESIDE})
    # A start for the tags, as if seen in 1,000 words of prose and 100 words of menus.
    dense = {True: Counter({"": 1000, "a": 20, "li": 20}), False: Counter({"": 100, "a": 200, "li": 200})}
    spoken = {True: Counter(), False: Counter({w: 50 for w in FURNITURE})}
    for page in pages:
        for kind, content, around in pieces(page):
            if "head" in around:
                continue
            told = bool(BESIDE & set(around))
            main = bool(MAIN & set(around)) and not told
            if kind == "text":
                n = len(content.split())
                dense[main][""] += n
                spoken[main].update(w for w in WORD.findall(html.unescape(content).lower()) if w in FURNITURE)
                for name in set(around) - INLINE - (PLAIN if told else set()):
                    (inside if main else outside)[name] += n
            elif content in LISTING:
                dense[main][content] += 1
    weights = {x: math.log((inside[x] + 0.5) / (outside[x] + 0.5)) for x in inside | outside if x not in ("html", "body")}
    denser = {x: math.log(dense[False][x] / dense[False][""] * dense[True][""] / dense[True][x]) for x in LISTING}
    costs = {f'"{w}"': min(FURNITURE_COST, math.log((spoken[False][w] + 0.5) / (spoken[True][w] + 0.5))) for w in FURNITURE}
    return weights | {f"<{x}>": -min(1.0, max(TAG_COST, y)) for x, y in denser.items()} | {w: -x for w, x in costs.items() if x > 0}


def _word_score(around: tuple[str, ...], weights: dict[str, float]) -> float:
    """1 for main text, negative beside it; the innermost names count, as far as they say something."""
    if "head" in around:
        return -BESIDE_COST
    if any(weights.get(x, 0) < -1 and x in BESIDE and not (x == "header" and MAIN & set(around)) for x in around):
        return -BESIDE_COST
    told = [w for x in around if abs(w := weights.get(x, 0.0)) > 1 and x not in BESIDE]
    return -BESIDE_COST if told and max(told) < 0 else 1.0


def main_text(page: str, weights: dict[str, float]) -> str:
    """The page's main text: blocks joined by one space, with white space made single."""
    row, known = [], {}
    costs = {w: weights[f'"{w}"'] - 1 for w in FURNITURE if f'"{w}"' in weights}
    for kind, content, around in pieces(page):
        if around not in known:
            known[around] = _word_score(around, weights)
        if kind != "text":
            # Links in headings and in what is left out anyway say nothing about the stretch.
            plain = content not in LISTING or known[around] < 0 or HEADINGS & set(around)
            row.append((-TAG_COST if plain else weights[f"<{content}>"], kind, ""))
        else:
            read = html.unescape(content)
            score = known[around] * len(read.split())
            # Where names tell that it is main text, its words needn't.
            if score > 0 and not any(x in HEADINGS or weights.get(x, 0.0) > 1 for x in around):
                score += sum(costs[w] for w in WORD.findall(read.lower()) if w in costs)
            row.append((score, "text" if known[around] > 0 else "beside", content))
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (score, kind, _) in enumerate(row):
        total += score
        if kind == "break" or i + 1 == len(row):
            if total <= 0:
                total, start = 0.0, i + 1
            elif total > best:
                best, region = total, (start, i + 1)
    text = "".join(content if kind == "text" else " " if kind in ("break", "beside") else "" for _, kind, content in row[slice(*region)])
    return " ".join(html.unescape(text).split())


def labelled_sample(pages: DataFrame, size: int = SAMPLE) -> list[str]:
    """Up to ``size`` pages that mark their main text, those with the smallest hashes of their address.

    The hashes are picked first, so that no task sends pages that aren't in the sample.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("url", "page_id").alias("pick"))
    picks = [r.pick for r in marked.select("pick").distinct().orderBy("pick").limit(size).collect()]
    if not picks:
        return []
    return [r.html for r in marked.where(F.col("pick") <= picks[-1]).groupBy("pick").agg(F.min("html").alias("html")).orderBy("pick").collect()]


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; null and empty pages have an empty text."""
    text = text_function(lambda page: (main_text(page, weights),), "text string")(F.col("html")).getField("text")
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
