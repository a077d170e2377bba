"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingmill.llm.html_extraction import infer_templates, extract_main_text
from ratingmill.llm.html_slots import extract_article_text, read_template
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.samples import random_text, with_conflicting_columns


def extract_without_template(page):
    return extract_article_text(page, read_template(None))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just\n text, 1 < 2", "just text, 1 < 2"),
        ("<nav><a>Home</a></nav><footer>&copy; us</footer>", ""),
        (
            "<P>un<b>bro</b>ken<br>line<p>&lt;p&gt; &amp;amp;&#233;",
            "unbroken line\n\n<p> &amp;é",
        ),
        (
            '<script>"</p>"</script><p title="a>b">one<!-- <p>two --></p><style>p{}',
            "one",
        ),
        (
            "<header><h1>Site</h1></header><div class='has-sidebar'><article><header><h1>Title</h1>"
            "</header><p>First</p><div class=ad>Buy</div><ul><li>a<li>b</ul><form>Mail</form>"
            f"<section id=comments><p>{'long ' * 99}</p></section></article><aside>More</aside>",
            "Title\n\nFirst\n\na\n\nb",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
        ("<div class=ad><h1>Offer</h1></div>" * 3000, ""),
        ("<div>" * 3000 + "deep", "deep"),
        ("<div>one<br> <br/>two<br>halves</div>", "one\n\ntwo halves"),
    ],
    ids=range(9),
)
def test_falls_back_to_markup_without_template(page, text):
    assert extract_without_template(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <li> </p> <td> <a> <b> <!-- = ' x & <h1> <hr>".split()
        )
    )
)
def test_tolerates_malformed_markup(fragments):
    assert isinstance(extract_without_template("".join(fragments)), str)


def unlabelled_page(seed):
    """Return a page with no semantic hints in its markup, and its expected article text."""
    blocks = [
        random_text(seed, 4),
        *(random_text(100 * seed + n, 25) for n in range(2 + seed % 3)),
        "The end.",
    ]
    title, first, *rest = blocks
    comments = "".join(
        f"<div class=x5><span>reader{n}</span><p>{random_text(-100 * seed - n - 50, 60)}</p></div>"
        for n in range(seed % 4)
    )
    links = "".join(
        f"<li><a href=/{n}>{random_text(seed + n, 3)}</a></li>"
        for n in range(3 + seed % 2)
    )
    page = (
        f"<html><body><div class=a><ul>{links}</ul></div><div class=b>{random_text(0, 200)}</div>"
        f"<div class=c><h1>{title}</h1><div class=d>Written by <i>author{seed}</i></div>"
        f"<p>{first}</p><div class=e>{random_text(seed % 2, 20)}</div><p>{'<p>'.join(rest)}</div>"
        f"<div class=f>{comments}</div><div class=g>All rights reserved</div></body></html>"
    )
    return page, "\n\n".join(blocks)


LAYOUTS = {
    "columns": "<table><tr><td><p>{fixed}<td><h1>{title}</h1>{first}{rest}<td><p>{stock}<p>{other}",
    "parts": "<div><h1>{title}</h1><div class=a1>{first}</div><div class=b>{stock}</div>"
    "<div class=a2>{rest}</div><div class=c><h3>Replies</h3><p>{other}</div></div><p>{fixed}",
    "flat": "<div>{other}</div><h1>{title}</h1>{first}{rest}<div><p>{stock}</div><div>{fixed}",
    "wrapped": "<form><div class=with-sidebar><h1>{title}</h1>{first}{rest}<aside>{other}</aside>",
}


def make_page_with_layout(layout, seed):
    """Return a page using one of LAYOUTS, and its expected article text, which ends in a list."""
    title, first, *rest = [
        random_text(50 * seed + n, 40 if n else 4) for n in range(3 + seed % 4)
    ]
    page = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{first}</p>",
        rest=f"<p>{'<p>'.join(rest)}<ul><li>yes<li>no</ul>",
        fixed=random_text(0, 20),
        stock=random_text(seed % 2, 10),
        other=random_text(50 * seed + 49, 12),
    )
    return page, "\n\n".join([title, first, *rest, "yes", "no"])


def test_host_template_removes_unlabelled_boilerplate(spark, as_if_huge):
    cases = [
        (n, f"https://Site.example/{n}", *unlabelled_page(n)) for n in range(1, 25)
    ]
    cases += [
        (n, f"//{name}.example", *make_page_with_layout(name, n))
        for name in LAYOUTS
        for n in range(100, 120)
    ]
    duplicate_page = "<h1>Same</h1><p><b>Lead</b></p><p>Body of the text</p><blockquote>Quote</blockquote>"
    paragraphs = [random_text(n, 50) for n in range(3000)]
    cases += [
        *[
            (
                30,
                "//mirror.example",
                duplicate_page,
                "Same\n\nLead\n\nBody of the text\n\nQuote",
            )
        ]
        * 4,
        (
            31,
            "http://long.example",
            "".join(f"<p>{text}" for text in paragraphs),
            "\n\n".join(paragraphs),
        ),
        (32, "https://site.example/null", None, ""),
        (33, "no address", "", ""),
        (None, None, "<p>nameless", "nameless"),
    ]
    pages = with_conflicting_columns(
        frame(spark, "page_id long, url string, html string, text string", cases)
    )
    extracted = extract_main_text(pages.withColumn("text", pages.url))
    assert_rows(
        extracted.select("page_id", "text"), [(case[0], case[3]) for case in cases]
    )


def make_page_in_section(section, seed):
    """Return an unlabelled page with `section` as its body class, and its expected article text."""
    page, text = unlabelled_page(seed)
    return page.replace("<body>", f"<body class={section}>"), text


def make_single_host_pages(spark, cases):
    rows = [(n, f"//site.example/{n}", page) for n, (page, _) in enumerate(cases)]
    return frame(spark, "page_id long, url string, html string", rows)


@pytest.mark.parametrize(
    "cases",
    [
        [
            *map(unlabelled_page, range(1, 25)),
            *(make_page_with_layout("flat", n) for n in range(100, 400)),
        ],
        [
            make_page_in_section(section, 24 * i + n)
            for i, section in enumerate("abcdefghijk")
            for n in range(1, 25)
        ],
    ],
    ids=["beside a large one", "eleven equal ones"],
)
def test_infers_templates_for_minority_layouts_within_host(spark, cases):
    extracted = extract_main_text(make_single_host_pages(spark, cases))
    assert_rows(
        extracted.select("page_id", "text"), enumerate(text for _, text in cases)
    )


def test_duplicate_articles_with_unique_tags_do_not_form_template(spark):
    page, text = unlabelled_page(50)
    duplicate = page.replace("<p>The end.", "<h2 id=closing>The end.</h2>"), text
    cases = [*map(unlabelled_page, range(1, 49)), duplicate, duplicate, duplicate]
    extracted = extract_main_text(make_single_host_pages(spark, cases))
    assert_rows(
        extracted.select("page_id", "text"), enumerate(text for _, text in cases)
    )


def test_templates_apply_to_new_pages_with_extra_tags(spark):
    templates = infer_templates(
        make_single_host_pages(spark, map(unlabelled_page, range(1, 25)))
    )
    page, text = unlabelled_page(31)
    new_pages = make_single_host_pages(
        spark, [(page.replace("</h1>", "</h1><img src=photo>"), text)]
    )
    for _ in range(2):
        assert_rows(extract_main_text(new_pages, templates).select("text"), [(text,)])
