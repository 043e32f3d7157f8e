"""The main text of web pages, by rules over their text blocks.

A first pass decides blocks by where they stand, how long they are, how much
of them is link text and how many stop words they hold. A second pass gives
short undecided blocks the label of their nearest decided neighbour.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never shown as part of the page's body.
SILENT = frozenset("script style noscript template title svg math iframe object select textarea button "
                   "datalist audio video canvas".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = (BLOCKS | SILENT) - frozenset("p li h1 h2 h3 h4 h5 h6 dt dd hr option tr td th".split())
# Words in class, id and role attributes that mark menus, adverts, notices, comments and the like.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|"
                    r"alert|popup|modal|overlay|newsletter|subscribe|sidebar|complementary|menu|nav|navbar|navigation|"
                    r"breadcrumbs?|pagination|pager|footer|contentinfo|masthead|toolbar|comments?|commentlist|disqus|replies|"
                    r"respond|share|sharing|social|related|recommended|login|signup|search|hidden)(?:$|[\s_-])")
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to in is that for it was on are as with be at this by from or
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine
de la le et les des en un une du dans est pour que qui par sur pas au avec
el que y los del se las por con no para su al lo como más""".split())
LONG, DENSE, LINKED = 70, 0.1, 0.5


class _Blocks(HTMLParser):
    """Collects the text blocks of a page as ``[parts, characters in links, region, heading]``.

    The region is 0 outside any article, -1 in boilerplate, and else the
    number of the article the block belongs to.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, int | None]] = []
        self.region: int | None = 0
        self.articles = 0
        self.links = 0
        self.fresh = True
        self.heading = False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.handle_data("\n")
        if tag in BLOCKS:
            self.fresh = True
            self.links = 0
            self.heading = tag in HEADINGS
            # A new block ends a paragraph that was left open, and a new item the one before.
            if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == tag == "li"):
                self.region = self.open.pop()[1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        if tag not in CONTAINERS and not (tag in ("p", "li") and MARKED.search(names)):
            return
        inside = self.region
        if inside is not None and inside >= 0:
            hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") or
                         (k == "style" and "display:none" in (v or "").replace(" ", "")) for k, v in attrs)
            if tag in SILENT:
                inside = None
            elif tag in BOILERPLATE or hidden or (tag == "header" and not inside) or \
                    (tag not in ("body", "html", "main", "article") and MARKED.search(names)):
                inside = -1
            elif tag in CONTENT and not inside:
                self.articles += 1
                inside = self.articles
        elif tag in SILENT:
            inside = None
        self.open.append((tag, self.region))
        self.region = inside

    def handle_startendtag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.fresh = True
            self.links = 0
            self.heading = False
        if any(t == tag for t, _ in self.open):
            while True:
                name, self.region = self.open.pop()
                if name == tag:
                    break

    def handle_data(self, data):
        if self.region is None:
            return
        if self.fresh or not self.blocks:
            self.blocks.append([[], 0, self.region, self.heading])
            self.fresh = False
        block = self.blocks[-1]
        if block[2] != self.region:
            block = [[], 0, self.region, self.heading]
            self.blocks.append(block)
        block[0].append(data)
        if self.links:
            block[1] += len(data)


def _first_pass(text: str, linked: int, region: int, heading: bool) -> bool | None:
    """Keep, drop, or undecided. An article speaks for a long block whose words are in no known language."""
    if region < 0:
        return False
    if linked > LINKED * len(text):
        return None if region or heading else False
    if len(text) < LONG:
        return None
    words = text.lower().split()
    if region or sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= DENSE * len(words):
        return True
    return None


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block, in page order; empty if there is none.

    Long running text is kept wherever it stands. Blocks of links are dropped;
    within an article only several in a row, or if it holds nothing else, and
    they say nothing about their neighbours there. Articles decide where words do not.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out. Character references are decoded, white
    space within a block becomes one space. Broken and cut-off pages are read
    as far as they go.
    """
    if not html:
        return ""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match(r"<[a-zA-Z/!?]|<$", html[last:]):
        html = html[:last]
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [(" ".join("".join(parts).split()), *about) for parts, *about in parser.blocks]
    blocks = [b for b in blocks if b[0]]
    has_article = any(b[2] > 0 for b in blocks)
    labels = [_first_pass(*b) for b in blocks]
    linked = [n > LINKED * len(text) for text, n, *_ in blocks]
    # An article of nothing but links is a teaser for another page.
    written = {b[2] for b, link in zip(blocks, linked) if not link}
    for i, (_, _, region, heading) in enumerate(blocks):
        beside = [j for j in (i - 1, i + 1) if 0 <= j < len(blocks) and blocks[j][2] == region and linked[j] and not blocks[j][3]]
        if region > 0 and (region not in written or linked[i] and not heading and beside):
            labels[i] = False

    # The nearest decided block before and after, within the same region.
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for order, out in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        held: dict[int, tuple[int, bool]] = {}
        for i in order:
            out.append(held.get(blocks[i][2]))
            if labels[i] or labels[i] is False and blocks[i][2] <= 0:
                held[blocks[i][2]] = (i, labels[i])
    after.reverse()
    kept = []
    for i, (text, _, region, _) in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = sorted((abs(j - i), not good) for j, good in filter(None, (before[i], after[i])))
            label = not near[0][1] if near else region > 0 or not has_article
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract(html: Column) -> Column:
    """``main_text`` for a column."""
    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in rows])
    return run(html)
