import html
import re
from collections import Counter
from random import Random

import pytest

from curarium.llm.html_extraction import (
    ScoredPage,
    extract_main_text,
    find_consensus_paths,
)
from curarium.llm.queries import main_texts
from tests.llm.support import random_words
from tests.support import to_multiset, read_rows, rows, table

PAGE_SCHEMA = "page_id bigint, url, html"
LONG_TEXT = " ".join(["a sentence that goes on"] * 8)
BOILERPLATE_HTML = f"""<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookieNotice">{LONG_TEXT}</div>
<aside>{LONG_TEXT}</aside><div class="left sidebar"><p>{LONG_TEXT}<p>{LONG_TEXT}</div><form><label>Search {LONG_TEXT}</label></form>"""
COMMENTS_HTML = f'<section id="comments">{f"<article class=entry><p>{LONG_TEXT}</p></article>" * 9}</section>'


def extract(source):
    page = ScoredPage.of(source)
    return page.text_of([page.best()] if page.best() else [])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", ""),
        ("plain &lt;b&gt; text, 1 < 2", "plain <b> text, 1 < 2"),
        (
            "<p>a\n\t b&nbsp; <b>c</b><i>d</i> &amp;amp; &#x41;&#66;&eacute;<br>e<p><p>f",
            "a b cd &amp; ABé\ne\nf",
        ),
        (
            '<title>t</title><SCRIPT>if (a < b) x = "</p>"</SCRIPT><style>p {}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            f"{BOILERPLATE_HTML}<article><h1>Title</h1><p>Short.</article>{COMMENTS_HTML}<footer>{LONG_TEXT}</footer>",
            "Title\nShort.",
        ),
        (
            f"{BOILERPLATE_HTML}<div class=x1><p>{LONG_TEXT}<ul><li>one<li>two</ul></div>",
            f"{LONG_TEXT}\none\ntwo",
        ),
        (
            f"<article><header><h1>T</h1>By A</header><div class=b><p>{LONG_TEXT}<div class=ad>Buy</div><p hidden>no</p>"
            f"<p><a href=x>A link alone</a></div><footer>Tags</footer>{COMMENTS_HTML}</article>",
            f"T\n{LONG_TEXT}\nA link alone",
        ),
        (
            f'<form><div class="layout-sidebar"><main><p>{LONG_TEXT}</main><aside>no</aside></div></form>',
            LONG_TEXT,
        ),
        (
            f"<div>{'<a href=x>a long menu entry</a> ' * 30}</div><div><p>Story.</p></div>",
            "Story.",
        ),
        (
            f"<table><tr><td><a href=x>Menu</a><td><p>{LONG_TEXT}<p>More.</table>",
            f"{LONG_TEXT}\nMore.",
        ),
        ("</div></article><article><p>never closed<script>cut off", "never closed"),
        (
            f"<div id=content><h1>T</h1><section><p>{LONG_TEXT}</section><section><p>End.</section></div>",
            f"T\n{LONG_TEXT}\nEnd.",
        ),
        (
            f"<div class=k><ul>{'<li><a href=x>More like this</a>' * 3}</ul><p>See <a href=x>it</a>.</div>",
            "See it.",
        ),
        (
            f"<main><article><p>A brief note.</article><div class=z><p>{LONG_TEXT}</div></main>",
            "A brief note.",
        ),
        (BOILERPLATE_HTML, ""),
        (
            '<p>a <span class="ad"><span>Buy</span> now</span> b <i hidden>no</i><b style="display: none">no</b>',
            "a b",
        ),
        (
            "<p>a <button>Share</button> b <svg><path d='M0'/><text>no</text></svg> c",
            "a b c",
        ),
        (
            "<article><p>a</p><a class=sponsored href=x><div>Buy</div></a><p style='visibility:hidden'>no",
            "a",
        ),
        (
            "<article><p>a <span class=ad>left open</p><p>b</p></article>",
            "a left open\nb",
        ),
        (
            "<pre><code><span class=comment># why</span> x = 1</code></pre>",
            "# why x = 1",
        ),
        ('<article class="post comments-open"><p>Story.</article>', "Story."),
        (
            f"<div id=content class=sidebar-left><p>Story.</div><div class=sidebar-left><p>{LONG_TEXT}</div>",
            "Story.",
        ),
        (
            "<article><p>Story.</p><form action=/find/>Find</form><div role=search>Find</div></article>",
            "Story.",
        ),
        ("<article><aside class='x'/><p>Story.</article>", "Story."),
        (
            f"<div role=main><p>A brief note.</div><div class=z><p>{LONG_TEXT}</div>",
            "A brief note.",
        ),
        (
            f"<main><h1>T</h1><div class=z><p>{LONG_TEXT}</div><div class=z><p>End.</div></main>",
            f"T\n{LONG_TEXT}\nEnd.",
        ),
        (
            f"<main><div class=z><p>{LONG_TEXT}</div><h2>9 replies</h2>{COMMENTS_HTML}</main>",
            LONG_TEXT,
        ),
        (
            f"<div id=page><h1>Site</h1><div id=content><p>{LONG_TEXT}</div></div>",
            LONG_TEXT,
        ),
    ],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert extract(source) == expected


@pytest.mark.parametrize(
    "fragment",
    [
        "<div>",
        "<div>x",
        "<a ",
        '<a b="',
        "<!--",
        "</x>",
        "<",
        "&a",
        "<li><b>x",
        "<script ",
        "<b hidden>",
        "<svg></p>",
    ],
)
def test_parses_pathological_markup_in_linear_time(fragment):
    # The markup is synthetic and intentionally malformed.
    assert extract("<article>kept</article>" + fragment * 40_000)


def test_host_consensus_overrides_misleading_page(either):
    def make_page(page_id, story):
        return f'<div class="wrap"><div class="box b{page_id}"><p>{story}</div><div class="more"><p>{LONG_TEXT}</div></div>'

    stories = [" ".join([LONG_TEXT] * 9)] * 6 + ["Brief."]
    pages = [
        (n, f"https://{'WWW.' * (n % 2)}site.example:80/{n}", make_page(n, story))
        for n, story in enumerate(stories)
    ]
    pages += [
        (7, "https://site.example/odd", "<p>Another layout."),
        (8, "https://other.example/", make_page(8, "Brief.")),
    ]
    pages_df = table(either, PAGE_SCHEMA, *pages)
    assert rows(find_consensus_paths(pages_df), "host", "path", "votes") == to_multiset(
        ("site.example", "body > div.wrap > div.b#.box", 6)
    )
    assert rows(
        extract_main_text(pages_df), "page_id", "text", "by_consensus"
    ) == to_multiset(
        *[(n, story, True) for n, story in enumerate(stories)],
        (7, "Another layout.", False),
        (8, LONG_TEXT, False),
    )


@pytest.mark.parametrize("tag", ["section", "div"])
def test_extracts_full_multi_section_article_with_or_without_consensus(spark, tag):
    sections = [
        f"<{tag}><p>Start.</{tag}>",
        f"<{tag}><h3>More</h3><a href=x>Another story to read</a></{tag}>",
        f"<{tag}><p>{LONG_TEXT}</{tag}>",
        f"<{tag} hidden><p>Hidden.</{tag}><{tag} role=complementary><p>Aside.</{tag}>",
        f"<{tag}><p>The end, with <a href=x>a link</a>.</{tag}>",
    ]
    source = f"<div class=wrap>{''.join(sections)}</div>"
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        (1, "http://h/1", source),
        (2, "http://h/2", source),
        (3, None, source),
    )
    full_text = f"Start.\n{LONG_TEXT}\nThe end, with a link."
    assert rows(extract_main_text(pages_df), "text", "by_consensus") == to_multiset(
        (full_text, True), (full_text, True), (full_text, False)
    )


def test_extracts_exact_article_text_across_templates(spark):
    templates = [
        "<header>{menu}</header><main><article>{article}</article><section id=comments>{talk}</section></main>",
        "<div>{menu}</div><div class=row><div class='c8 post-{n}'>{article}</div><div class=c4>{side}</div></div>",
        "<div id=a>{menu}</div><div id=b><div id=c>{article}</div><div id=d>{talk}</div></div><div id=e>{side}</div>",
        "<TABLE><TR><TD>{menu}</TD><TD>{article}</TD><TD>{side}</TD></TR></TABLE>",
        "{menu}{article}<div class=cookie-banner>{side}</div><footer>{side}</footer>",
        "<article><div class=part>{article}</div><div class=reader-comments>{talk}</div><form>{side}</form></article>",
    ]
    rng, pages, expected = Random(1), [], []
    for n in range(600):
        blocks = [
            " ".join(random_words(rng, rng.randrange(1, 90)))
            for _ in range(rng.randrange(1, 9))
        ]
        sections = {
            "article": "<div class=advert>Buy</div>".join(
                f"<p>{block}</p>" for block in blocks
            ),
            "menu": f"<ul>{'<li><a href=/>Section</a>' * 5}</ul>",
            "side": f"<p>{' '.join(random_words(rng, 25))}</p>",
            "talk": f"<div class=u><p>{' '.join(random_words(rng, 40))}</p></div>"
            * rng.randrange(6),
        }
        pages.append(
            (
                n,
                f"http://host{n % len(templates)}/{n}",
                templates[n % len(templates)].format(n=n, **sections),
            )
        )
        expected.append((n, "\n".join(blocks)))
    assert rows(
        extract_main_text(table(spark, PAGE_SCHEMA, *pages)), "page_id", "text"
    ) == to_multiset(*expected)


# Pages with a misleading tag, class/ID or text length. The numbered placeholders, in order, form the article.
MISLEADING_TEMPLATES = [
    "<main><h1>{0}</h1><div class=lead>{1}</div><div class=body><p>{2}<p>{3}</div></main>",
    "<main><h1>{0}</h1><div class=lead>{1}</div><div class=entry-content><p>{2}<p>{3}</div></main>",
    "<div class=wrap><h1>{0}</h1><div class=lead>{1}</div><div class=body><p>{2}<p>{3}</div></div><div class=z>{x}",
    "<article><h1>{0}</h1><p>{1}<section id=related-work><p>{2}</section><section id=social-impact><p>{3}</section>",
    "<article><p>{0}<section id=informed-consent><h2>{1}</h2><p>{2}</section><p>{3}<section id=related-posts><p>{x}",
    "<article><h1>{0}</h1><div class=text-widget><p>{1}<p>{2}<p>{3}</div><div class=wp-comments><p>{x}</div></article>",
    "<form id=all><nav>{x}</nav><div class=k><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><footer>{x}</footer></form>",
    "<form><div class=k><p>{0}<p>{1}<p>{2}<p>{3}</div></form><form><label>{x}</label></form>",
    "<article><p>{x}</article><div class=story><p>{0}<p>{1}<p>{2}<p>{3}</div>",
    "<article><h3><a href=next>More</a></h3><p>{x}</article><div class=k><p>{0}<p>{1}<p>{2}<p>{3}</div>",
    "<div class=k><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><article><p>{x}</article>",
    *(
        f"<article><p>{{0}}<p>{{1}}<p>{{2}}<p>{{3}}</article><div class=z>{'<p>{x}' * n}</div>"
        for n in (1, 3, 300)
    ),
    "<article><p>{0}<p>{1}<ul><li><a href=a>{2}</a><li><a href=b>{3}</a></ul></article>",
    "<article><p>{0}<ul><li><a href=a>{1}</a><li><a href=b>{2}</a><li><a href=c>{3}</a></ul></article>",
    "<article><p>{0}<p>{1}<ul><li><a href=a>Print</a></ul><p>{2}<p>{3}<div class=zz-share>Tell a friend</div>",
    "<div class=k><p>{0}<p>{1}<p>{2}<p>{3}</div><div class=text-widget><p>{x}<p>{x}<p>{x}<p>{x}<p>{x}</div>",
]


def test_preserves_article_text_despite_misleading_markup(spark):
    rng, pages, expected = Random(3), [], {}
    for host_id, template in enumerate(MISLEADING_TEMPLATES):
        for _ in range(5):
            *texts, boilerplate = (
                " ".join(random_words(rng, count)) for count in (3, 9, 40, 60, 25)
            )
            expected[len(pages)] = "\n".join(texts)
            pages.append(
                (
                    len(pages),
                    f"http://host{host_id}/",
                    template.format(*texts, x=boilerplate),
                )
            )
    for page_id, text in (
        extract_main_text(table(spark, PAGE_SCHEMA, *pages))
        .select("page_id", "text")
        .collect()
    ):
        assert text == expected[page_id], MISLEADING_TEMPLATES[page_id // 5]


def test_does_not_truncate_long_page(spark):
    lines = [f"line {n}" for n in range(60_000)]
    source = f"{BOILERPLATE_HTML}<article><p>{'<p>'.join(lines)}</article>"
    assert extract_main_text(
        table(spark, PAGE_SCHEMA, (1, "http://h/", source))
    ).first().text == "\n".join(lines)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    edge_case_rows = [
        (1, None, "<p>a", "old"),
        (1, None, "<p>a", "old"),
        (None, "no url", None, None),
        (2, "http://h/", "", "old"),
    ]
    pages_df = table(spark, f"{PAGE_SCHEMA}, text", *edge_case_rows)
    assert rows(extract_main_text(pages_df), "page_id", "text") == to_multiset(
        (1, "a"), (1, "a"), (None, ""), (2, "")
    )
    assert extract_main_text(table(spark, PAGE_SCHEMA)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def parse_article(source):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", source)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], parse_article(page["html"]))
        for page in read_rows(sample_dir, "pages")
    ]
    assert rows(
        main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    ) == to_multiset(*[(*row, len(row[1])) for row in expected])


def test_consensus_paths_match_brute_force_vote_counts(either):
    rng, pages, votes = Random(6), [], Counter()
    for page_id in range(400):
        host = f"host{min(rng.randrange(60), 39)}.example"
        (layout,) = rng.choices(
            ["story", "entry", "prose", "essay", None], [8, 4, 3, 1, 2]
        )
        source = (
            layout
            and f"{BOILERPLATE_HTML}<div class={layout}><p>{' '.join(random_words(rng, 60))}</div>"
        )
        pages.append(
            (page_id, f"https://{rng.choice(['', 'WWW.'])}{host}/{page_id}", source)
        )
        if source:
            page = ScoredPage.of(source)
            votes[host, page.path_ids[page.best()]] += 1
    host_totals = Counter(host for host, _ in votes.elements())
    vote_shares = [
        (host, path, count, count / host_totals[host])
        for (host, path), count in votes.items()
    ]
    expected = [
        (host, path, count, share)
        for host, path, count, share in vote_shares
        if count >= 2 and share >= 0.2
    ]
    assert len(host_totals) < len(expected) < len(vote_shares)
    assert rows(
        find_consensus_paths(table(either, PAGE_SCHEMA, *pages)),
        "host",
        "path_id",
        "votes",
        "share",
    ) == to_multiset(*expected)
