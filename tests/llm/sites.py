"""Synthetic web pages in several markup styles, each paired with its expected main text."""

import random

from tests.llm.corpus import prose

SEMANTIC_TEMPLATE = """<!doctype html><html><head><title>{junk}</title><script>var end = "</p>";</script></head><body>
<header><h2>{junk}</h2>{menu}</header><div class="cookie-banner"><p>{long_junk}</p></div><main>
<article><header><h1>{title}</h1><p>{junk}</p></header>{first}<div class="adSlot">{junk}</div>{rest}
<footer>{junk}</footer></article><section id="comments"><h3>{junk}</h3>{comments}</section></main>
<aside><article><p>{long_junk}</p></article></aside><form><label>{junk}</label><button>{junk}</button></form>
<footer><p>{long_junk}</p></footer>"""
DESCRIPTIVE_CLASS_TEMPLATE = """<body class="has-sidebar"><form id="page"><div id="masthead">{junk}</div><div class="top-menu">{menu}</div>
<div class="wrap sidebar-left"><div class="post category-social"><h1>{title}</h1><div class="entry-content">{first}
<div class="newsletter"><p>{long_junk}</p></div>{rest}</div></div><div class="comment-list">{comments}</div></div>
<div class="widget"><p>{long_junk}</p></div><div id="foot">{junk}</div></form>"""
OPAQUE_CLASS_TEMPLATE = """<body><div class="c{n}1">{menu}</div><div class="c{n}2">{junk}</div><div class="c{n}3"><div class="c{n}4">
<h1>{title}</h1>{first}{rest}</div><div class="c{n}5">{comments}</div></div><div class="c{n}6"><p>{long_junk}</p>{menu}
</div><div class="c{n}7">{junk}</div>"""
TABLE_TEMPLATE = """<BODY><TABLE><TR><TD colspan=2>{junk}<TR><TD>{menu}<TD><H1>{title}</H1>{first}{rest}<TR><TD>{junk}</TABLE>"""
SECTION_TEMPLATE = """<body>{menu}<div><h1>{title}</h1><section>{first}</section><section>{rest}</section></div>
<div><p>{junk}</p></div>"""
PAGE_TEMPLATES = (
    SEMANTIC_TEMPLATE,
    DESCRIPTIVE_CLASS_TEMPLATE,
    OPAQUE_CLASS_TEMPLATE,
    TABLE_TEMPLATE,
    SECTION_TEMPLATE,
)


def page(number: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    rng = random.Random(number)

    def generate_text(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words)).replace(
            "\n", " "
        )

    def render_paragraph(block: str) -> str:
        first, rest = block.split(" ", 1)
        return rng.choice(
            [
                f"<p>{block}</p>",
                f"<p><b>{first}</b>\n {rest}",
                f'<p><a href="/x">{first}</a> {rest}</p>',
            ]
        )

    title = generate_text(3, 8)
    paragraphs = [generate_text(15, 90) for _ in range(rng.randint(2, 7))]
    heading = generate_text(2, 4)
    item = generate_text(3, 9)
    html = PAGE_TEMPLATES[number % len(PAGE_TEMPLATES)].format(
        n=rng.getrandbits(20),
        title=title,
        first=render_paragraph(paragraphs[0]),
        rest=f"<h2>{heading}</h2><ul><li>{item}</ul>{''.join(map(render_paragraph, paragraphs[1:]))}",
        junk=generate_text(2, 10),
        long_junk=generate_text(25, 60),
        menu=f"<ul>{''.join(f'<li><a href=/{n}>{generate_text(1, 3)}</a>' for n in range(rng.randint(3, 8)))}</ul>",
        comments="".join(
            f"<div><b>{generate_text(1, 2)}</b><p>{generate_text(10, 80)}</p></div>"
            for _ in range(rng.randint(0, 5))
        ),
    )
    return html, "\n".join([title, paragraphs[0], heading, item, *paragraphs[1:]])
