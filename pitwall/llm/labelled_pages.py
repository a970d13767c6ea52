"""A small set of synthetic labelled pages for training the default `html_text` decision tree.

The tree only uses counts and markup features, so the words are placeholders. What matters are the
block lengths and the layouts, which range from semantic HTML to plain tables.
"""

import random
import re
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: `{name}` expands to another fragment, `[3-9]` to 3-9 words, and `[3-9!]` to 3-9
# words labelled as main text. A tuple lists alternatives, one of which is chosen at random.
_FRAGMENT_TEMPLATES = {
    "link": '<a href="/">[1-3]</a>',
    "teaser": ('<a href="/">[4-14]</a>', '<a href="/">[6-14]</a> [1-2]'),
    "menu": (
        "<ul><li>{link}</li><li>{link}</li><li>{link}</li><li>{link}</li></ul>",
        "<div>{link} {link} {link} {link} {link} {link} {link}</div>",
        "<p>{link} {link} {link} {link}</p>",
    ),
    "teasers": (
        "<ul><li>{teaser}</li><li>{teaser}</li><li>{teaser}</li></ul>",
        "<p>{teaser}</p><p>{teaser}</p>",
        "<h3>{teaser}</h3><h3>{teaser}</h3>",
    ),
    "blurb": (
        "<p>[1-15]</p>",
        "<p>[15-90]</p>",
        "<div>[1-60]</div>",
        "<h3>[1-4]</h3><p>[5-70]</p>",
    ),
    "remarks": "<h3>[1-3]</h3><div>{link} [1-4]</div>{blurb}<div>[1-4]</div>{blurb}",
    "paragraph": (
        "<p>[1-4!]</p>",
        "<p>[5-20!]</p>",
        "<p>[20-60!]</p>",
        "<p>[60-300!]</p>",
    ),
    "section": (
        "{paragraph}",
        "{paragraph}{paragraph}{paragraph}",
        "<h2>[1-8!]</h2><p>[20-150!]</p>{paragraph}",
        "<p>[15-60!]</p><ul><li>[1-12!]</li><li>[1-25!]</li></ul><p>[15-90!]</p>",
        "<blockquote>[5-40!]</blockquote>{paragraph}",
        "<div>[25-150!]</div><div>[25-150!]</div>",
    ),
    "title": "<h1>[1-14!]</h1>",
    "body": ("{paragraph}", "{section}{section}", "{section}{section}{section}"),
    "boxed": ("", "<div>[1-6!]</div>", "<div>[1-20!]</div>{paragraph}"),
    "long_body": "<p>[20-150!]</p>{section}{section}",
}
_LAYOUTS = (
    """<header>[1-9]<nav>{menu}</nav></header><div class="ad">{blurb}</div>
    <article>{title}{body}{boxed}</article><footer>{blurb}</footer>""",
    """<div id="cookie-notice">{blurb}</div><header><h1>[1-4]</h1>{menu}</header><main><article>
    <header>{title}<p>[2-8]</p></header>{body}<aside>{blurb}</aside>{boxed}{body}{teasers}</article>
    <section id="comments">{remarks}<form>{blurb}</form></section></main>
    <aside>{blurb}{teasers}</aside><footer>{menu}{blurb}</footer>""",
    """{menu}{blurb}<article>{title}{boxed}{body}{menu}</article>{remarks}{teasers}{blurb}""",
    """<div id="header">[1-6]</div><div class="menu">{menu}</div><div id="content">{title}{body}
    <div class="promo">{blurb}</div>{body}{boxed}{teasers}<div class="comments">{remarks}</div>
    </div><div class="sidebar">{blurb}{teasers}</div><div id="footer">{blurb}</div>""",
    """<div>[1-6]</div>{menu}{title}<div class="post">{long_body}{boxed}</div>{teasers}
    <div>[3-15]</div>""",
    """<div>[1-6]</div>{menu}<div>[2-18]</div><div>{title}{long_body}</div>{teasers}
    <div>[3-20]</div>{menu}<p>[3-14]</p>""",
    """<table><tr><td>[1-5]</td></tr><tr><td>{menu}</td><td>{title}{long_body}</td>
    <td><h3>[1-3]</h3>{teasers}</td></tr><tr><td>[3-14]</td></tr></table>""",
    "<article>{title}{body}{boxed}</article>",
    "<article>{boxed}{body}{body}</article>",
    "<nav>{menu}</nav><main>{body}{boxed}{body}</main>",
    "<nav>{menu}</nav><article>{paragraph}</article>",
    "{menu}<article>{title}<p>[1-2!]</p>{teasers}{body}{teasers}{paragraph}</article>",
    "{title}{body}{body}",
    "{paragraph}{body}",
)
_PAGES_PER_LAYOUT = 12
# Fraction of main text blocks that contain a link. A link covers up to half of the block's words.
_LINKED_SHARE = 0.2
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}|\[(\d+)-(\d+)(!?)\]")


def generate_labelled_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate synthetic pages with `html` and `main_blocks` columns, determined by `seed`."""
    rng = random.Random(seed)
    pages = [_generate_page(layout, rng) for layout in _LAYOUTS * _PAGES_PER_LAYOUT]
    return spark.createDataFrame(pa.Table.from_pylist(pages))


def _generate_page(layout: str, rng: random.Random) -> dict:
    word_ids, main_blocks = count(), []

    def expand_placeholder(match: re.Match) -> str:
        fragment_name, min_words, max_words, is_main = match.groups()
        if fragment_name:
            template = _FRAGMENT_TEMPLATES[fragment_name]
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder,
                template if isinstance(template, str) else rng.choice(template),
            )
        words = [
            f"w{next(word_ids)}"
            for _ in range(rng.randint(int(min_words), int(max_words)))
        ]
        if is_main:
            main_blocks.append(" ".join(words))
            if len(words) > 1 and rng.random() < _LINKED_SHARE:
                n_linked = rng.randint(1, len(words) // 2)
                words[:n_linked] = [
                    '<a href="/">' + " ".join(words[:n_linked]) + "</a>"
                ]
        return " ".join(words)

    return {
        "html": _PLACEHOLDER_PATTERN.sub(expand_placeholder, layout),
        "main_blocks": main_blocks,
    }
