"""Labelled web pages to learn from: given texts laid out as articles among menus, notices and the like.

Real pages say what is article only where their markup does.  Pages in other layouts are made here: each part
of a page gets a tag and names that such parts bear on the web, and texts of its kind.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from .html_blocks import Block, page_blocks

#: Stands before every text that belongs to the article (a private-use character).
MARK = "\ue000"

#: Tags and class or id names of each part of a page.
PARTS = {
    "article": ("article main div section td",
                "article main content post entry story text body post-content entry-content article-body page-content wrapper container"),
    "menu": ("nav ul div", "nav menu navbar navigation topnav main-menu breadcrumb breadcrumbs tabs links toc pagination"),
    "header": ("header div", "header masthead topbar site-header branding top logo"),
    "footer": ("footer div", "footer site-footer bottom colophon copyright legal"),
    "sidebar": ("aside div ul section", "sidebar aside widget related popular recommended recent tags archive right-column trending more"),
    "notice": ("div section aside", "cookie consent notice alert popup modal gdpr message subscribe newsletter paywall banner disclaimer"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo promotion sponsor adsense offer"),
    "comments": ("section div ol ul", "comments comment comment-list replies reply discussion respond reader-comments thread responses"),
    "form": ("form div fieldset", "search login signup contact form register feedback"),
    "share": ("div ul p", "share social follow buttons tools print"),
}

#: Short texts of pages that are not article, in the languages of the web's larger sites.
PHRASES = {
    "menu": "Home|About|Contact|News|Login|Products|Startseite|Über uns|Kontakt|Accueil|Contactez-nous|Inicio|Noticias|Next|Previous".split("|"),
    "footer": ("All rights reserved|Privacy policy|Terms of use|Imprint|Impressum|Datenschutz|Mentions légales|"
               "Tous droits réservés|Aviso legal|Todos los derechos reservados|Powered by").split("|"),
    "notice": ("We use cookies to improve your experience.|Accept all|By using this site you agree to our privacy policy.|"
               "Wir verwenden Cookies.|Alle akzeptieren|Nous utilisons des cookies.|Tout accepter|Utilizamos cookies.|"
               "Aceptar|Subscribe to our newsletter|Please enable JavaScript").split("|"),
    "advert": "Advertisement|Sponsored|Anzeige|Publicité|Publicidad|Buy now|Shop now|Free shipping on all orders!".split("|"),
    "comments": ("Comments|Leave a reply|Reply|Kommentare|Antworten|Commentaires|Répondre|Comentarios|Responder|"
                 "3 comments|Posted by|says:").split("|"),
    "form": "Search|Your e-mail|Name|Password|Send|Suche|Rechercher|Buscar|Sign in|Forgot your password?".split("|"),
    "share": "Share|Tweet|Print|E-mail|Teilen|Partager|Compartir|Follow us".split("|"),
    "sidebar": "Related articles|Most read|Recent posts|Tags|Meistgelesen|Articles récents|Más leídas|Read more".split("|"),
}


def made_page(rng: random.Random, long_texts: list[str], short_texts: list[str]) -> str:
    """One page in a random layout; :data:`MARK` stands before each text of its article."""
    some = lambda texts, low, high: [rng.choice(texts) for _ in range(rng.randint(low, high))]

    def part(name: str, inner: str) -> str:
        tags, names = (words.split() for words in PARTS[name])
        tag = rng.choice(tags)
        plain = tag in ("article", "main", "nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        named = "" if plain else f' {rng.choice(("class", "id"))}="{" ".join({rng.choice(names), rng.choice(names)})}"'
        return f"<{tag}{named}>{inner}</{tag}>"

    linked = lambda texts: "".join(f'<li><a href="#">{t}</a></li>' for t in texts)
    plain = lambda texts: "".join(f"<{tag}>{t}</{tag}>" for t in texts for tag in [rng.choice(("p", "div", "p"))])
    phrases = lambda name, high=3: some(PHRASES[name], 1, high)
    teaser = lambda: rng.choice(long_texts)[:rng.choice((60, 150, 400))]
    other: dict[str, Callable[[], str]] = {
        "menu": lambda: linked([rng.choice((rng.choice(PHRASES["menu"]), t)) for t in some(short_texts, 2, 9)]),
        "header": lambda: plain(some(short_texts, 1, 2)) + rng.choice(("", part("menu", linked(phrases("menu", 6))))),
        "footer": lambda: rng.choice(("", "&copy; 2024 ")) + rng.choice((teaser(), "")) + plain(phrases("footer")),
        "sidebar": lambda: f"<h3>{rng.choice(PHRASES['sidebar'])}</h3>" + rng.choice((linked(some(short_texts, 2, 8)), plain([teaser(), teaser()]))),
        "notice": lambda: plain(phrases("notice")) + rng.choice(("", f"<p>{teaser()}</p>")),
        "advert": lambda: rng.choice((teaser(), plain(phrases("advert", 2)), plain([rng.choice(PHRASES["advert"]), teaser()]))),
        "comments": lambda: f"<h3>{rng.choice(PHRASES['comments'])}</h3>" + "".join(
            rng.choice(("<li>{}</li>", '<div class="comment">{}</div>', "<div>{}</div>"))
            .format(rng.choice((f"<b>{rng.choice(short_texts)}</b>", "")) + plain(some(long_texts, 1, 2))) for _ in range(rng.randint(1, 5))),
        "form": lambda: plain(phrases("form")) + "<input>",
        "share": lambda: linked(phrases("share")),
    }
    extra = lambda names, chance: "".join(part(n, other[n]()) for n in names.split() if rng.random() < chance)

    body = [rng.choice(("<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>")).format(MARK + rng.choice(short_texts))]
    for text in some(long_texts, 1, 12):
        form = rng.choice(["<p>{}</p>"] * 8 + ["<div>{}</div>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "{}<br>", "<p><a href='#'>{}</a></p>"])
        body.append(form.format(MARK + text))
        if rng.random() < 0.15:
            body.append("<{0}>{1}</{0}>".format(rng.choice(("h2", "h3", "h4")), MARK + rng.choice(short_texts)))
        if rng.random() < 0.1:
            items = [MARK + t for t in some(short_texts + long_texts, 2, 5)]
            body.append(rng.choice(("<ul><li>{}</li></ul>", "<ol><li>{}</li></ol>")).format("</li><li>".join(items)))
        if rng.random() < 0.05:
            cells = "</td><td>".join(MARK + t for t in some(short_texts, 2, 6))
            body.append(f"<table><tr><td>{cells}</td></tr></table>")
        body.append(extra("advert sidebar notice share", 0.03))
    article = part("article", "".join(body) + extra("share comments sidebar", 0.2))
    before, after = extra("notice header menu form advert sidebar", 0.5), extra("share comments sidebar advert notice form footer", 0.5)
    page = before + article + after
    return f"<html><body>{rng.choice((page, f'<div>{page}</div>', part('article', page)))}</body></html>"


def self_labelled(blocks: list[Block]) -> list[bool] | None:
    """Which blocks are article by the page's own markup; none if it has no article element."""
    outside = {"nav", "aside", "footer", "form"}
    inside = [bool({"article", "main"} & set(b.path)) and not outside & set(b.path) for b in blocks]
    return inside if any(inside) else None


def labelled_pages(pages: list[str], made: int, seed: int = 0) -> list[tuple[list[Block], list[bool]]]:
    """Blocks and labels of the given pages that label themselves, and of ``made`` pages of their texts."""
    read = [page_blocks(html) for html in pages]
    out = [(blocks, labels) for blocks in read if (labels := self_labelled(blocks))]
    texts = sorted({b.text.replace("<", " ").replace("&", "&amp;") for blocks in read for b in blocks})
    long_texts, short_texts = [t for t in texts if len(t) > 80], [t[:80] for t in texts if len(t) > 2]
    rng = random.Random(seed)
    for _ in range(made if long_texts else 0):
        blocks = page_blocks(made_page(rng, long_texts, short_texts))
        labels = [MARK in b.text for b in blocks]
        out.append(([b._replace(text=b.text.replace(MARK, "")) for b in blocks], labels))
    return out
